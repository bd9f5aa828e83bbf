-- Three columns of the staged recharges.
SELECT msisdn, domingo, monto FROM recharge_stage
