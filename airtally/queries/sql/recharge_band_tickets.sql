-- The mean ticket of each band.
SELECT lnofbsn_id, msisdn, domingo, COLUMNS('_tkt_') FROM ${recharge_features_by_market}
