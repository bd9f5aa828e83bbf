-- The mean count of each band.
SELECT lnofbsn_id, msisdn, domingo, COLUMNS('_avgq_evt_') FROM ${recharge_features_by_market}
