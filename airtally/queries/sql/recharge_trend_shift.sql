-- Staged amounts of the three bands before 2024-04-14.
WITH bands AS (
    SELECT lnofbsn_id, msisdn,
        sum(if(age // 28 = 0, monto, 0)) AS x1,
        sum(if(age // 28 = 1, monto, 0)) AS x2,
        sum(if(age // 28 = 2, monto, 0)) AS x3
    FROM (SELECT *, DATE '2024-04-14' - domingo AS age FROM ${filter_lookback})
    WHERE msisdn IS NOT NULL AND monto > 0 AND age % 28 <= 21
    GROUP BY ALL
)
SELECT
    lnofbsn_id, msisdn, x1::DOUBLE AS amount_x1, x2::DOUBLE AS amount_x2, x3::DOUBLE AS amount_x3,
    2 * x1 / nullif(x2 + x3, 0) AS recent_ratio,
    2 * sum(x1) OVER market / nullif(sum(x2 + x3) OVER market, 0) AS market_ratio,
    CASE
        WHEN x1 = 0 THEN 'stopped' WHEN x2 + x3 = 0 THEN 'new'
        WHEN x1 < x2 AND x2 < x3 THEN 'falling' WHEN x1 > x2 AND x2 > x3 THEN 'rising' ELSE 'mixed'
    END AS trend
FROM bands
WINDOW market AS (PARTITION BY lnofbsn_id)
