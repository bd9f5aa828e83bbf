-- Statistics of every numeric feature of the week ending 2024-04-14.
SELECT
    feature, count(*) AS total_rows, count(*) - count(value) AS null_rows, count(*) FILTER (value = 0) AS zero_rows,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
    median(value) AS median_value, stddev_samp(value) AS stddev_value
FROM (
    SELECT feature, value FROM ${recharge_feature_values}
    UNION ALL
    SELECT feature, value
    FROM (SELECT COLUMNS(* EXCLUDE (lnofbsn_id, domingo, msisdn, pack_ultima))::DOUBLE FROM ${pack_features_by_market})
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))
)
GROUP BY feature
