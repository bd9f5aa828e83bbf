-- The week's last day with a pack.
SELECT lnofbsn_id, msisdn, domingo, pack_ultima FROM ${pack_features_by_market}
