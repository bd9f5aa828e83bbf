-- The week's recharge means.
SELECT lnofbsn_id, msisdn, domingo, avg_cantidad, avg_monto FROM ${recharge_features_by_market}
