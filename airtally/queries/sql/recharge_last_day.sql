-- The last recharge day in twelve weeks.
SELECT lnofbsn_id, msisdn, domingo, ultima FROM ${recharge_features_by_market}
