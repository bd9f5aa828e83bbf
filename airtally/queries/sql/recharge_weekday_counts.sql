-- The week's recharges by weekday.
SELECT lnofbsn_id, msisdn, domingo, COLUMNS('^cantidad_') FROM ${recharge_features_by_market}
