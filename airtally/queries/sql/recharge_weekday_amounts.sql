-- The week's recharged amount by weekday.
SELECT lnofbsn_id, msisdn, domingo, COLUMNS('^monto_') FROM ${recharge_features_by_market}
