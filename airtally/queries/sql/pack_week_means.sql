-- The week's means per pack type.
SELECT lnofbsn_id, msisdn, domingo, pack_avg_cantidad, pack_avg_monto FROM ${pack_features_by_market}
