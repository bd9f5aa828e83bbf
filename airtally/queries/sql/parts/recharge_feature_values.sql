-- The week's numeric recharge features, one row per subscriber and feature.
SELECT * FROM (
    SELECT (lnofbsn_id, msisdn) AS subscriber, COLUMNS(* EXCLUDE (lnofbsn_id, domingo, msisdn, ultima))::DOUBLE
    FROM ${recharge_features_by_market}
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (subscriber))))
