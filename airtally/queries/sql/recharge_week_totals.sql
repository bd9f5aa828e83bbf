-- The week's recharge totals.
SELECT lnofbsn_id, msisdn, domingo, cantidad, monto FROM ${recharge_features_by_market}
