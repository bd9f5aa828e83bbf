-- The week's pack totals.
SELECT lnofbsn_id, msisdn, domingo, pack_cantidad, pack_monto FROM ${pack_features_by_market}
