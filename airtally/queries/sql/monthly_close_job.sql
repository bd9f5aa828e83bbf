-- Recharge and pack totals of April 2024.
SELECT
    lnofbsn_id, '202404' AS month_key, msisdn,
    count(recharge) AS recharge_count,
    coalesce(sum(recharge), 0)::DOUBLE AS recharge_amount,
    (count(DISTINCT day_key) FILTER (recharge IS NOT NULL))::INT AS recharge_days,
    count(pack) AS pack_count,
    coalesce(sum(pack), 0)::DOUBLE AS pack_amount
FROM (
    SELECT *, amount AS recharge FROM ${counted_topups} UNION ALL BY NAME SELECT *, amount AS pack FROM ${counted_packs}
)
WHERE day_key BETWEEN DATE '2024-04-01' AND DATE '2024-04-30'
GROUP BY lnofbsn_id, msisdn
