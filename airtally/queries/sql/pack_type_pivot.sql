-- The week's totals of the four main pack types.
SELECT lnofbsn_id, msisdn, domingo, COLUMNS('(data|voice)$') FROM ${pack_features_by_market}
