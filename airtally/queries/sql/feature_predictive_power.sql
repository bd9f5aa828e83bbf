-- For each numeric feature of the training table, how often a lapsed row has a lower value than another row.
WITH feature_values AS (
    SELECT feature, no_recharge, round(value, 6) AS value
    FROM (
        SELECT no_recharge, COLUMNS(* EXCLUDE (
            lnofbsn_id, domingo, msisdn, ultima, pack_ultima, next_count, next_amount, no_recharge
        ))::DOUBLE
        FROM ${weekly_training_table}
    ) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (no_recharge))))
),
counts AS (
    SELECT feature, value, count(*) FILTER (no_recharge) AS lapsed, count(*) FILTER (NOT no_recharge) AS others,
        sum(lapsed) OVER (PARTITION BY feature ORDER BY value NULLS FIRST) - lapsed / 2 AS lapsed_below
    FROM feature_values
    GROUP BY feature, value
)
SELECT
    feature, sum(lapsed + others)::BIGINT AS total_rows, sum(lapsed)::BIGINT AS lapsed_rows,
    sum(if(value IS NULL, lapsed + others, 0))::BIGINT AS null_rows,
    sum(if(value IS NULL, lapsed, 0))::BIGINT AS null_lapsed_rows,
    sum(others * lapsed_below) / nullif(sum(lapsed) * sum(others), 0) AS auc
FROM counts
GROUP BY feature
