-- The mean amount of each band.
SELECT lnofbsn_id, msisdn, domingo, COLUMNS('_avgamt_') FROM ${recharge_features_by_market}
