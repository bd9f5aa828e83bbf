-- Recharge and pack totals per number for May 2024, with the calendar row that records its close.
SELECT
    '202405' AS month_key, msisdn,
    count(recharge) AS recharge_count,
    coalesce(sum(recharge), 0)::DOUBLE AS recharge_amount,
    (count(DISTINCT day_key) FILTER (recharge IS NOT NULL))::INT AS recharge_days,
    count(pack) AS pack_count,
    coalesce(sum(pack), 0)::DOUBLE AS pack_amount,
    DATE '2024-06-02' AS fin,
    greatest(DATE '2024-05-31', ${last_monthly_run}) AS last_monthly
FROM (
    SELECT *, amount AS recharge FROM ${counted_topups} UNION ALL BY NAME SELECT *, amount AS pack FROM ${counted_packs}
)
WHERE day_key BETWEEN DATE '2024-05-01' AND DATE '2024-05-31'
GROUP BY msisdn
