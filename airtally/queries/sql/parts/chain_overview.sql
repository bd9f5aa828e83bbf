-- The trend and the window of the cutoff 2024-04-14 side by side, from `population`, `recharges` and `purchases`.
WITH trend AS (
    SELECT
        lnofbsn_id, msisdn,
        count(recharge) AS recharge_count,
        coalesce(sum(recharge), 0)::DOUBLE AS recharge_amount,
        (count(DISTINCT domingo) FILTER (recharge IS NOT NULL))::INT AS recharge_weeks,
        count(pack) AS pack_count,
        coalesce(sum(pack), 0)::DOUBLE AS pack_amount,
        (count(DISTINCT domingo) FILTER (pack IS NOT NULL))::INT AS pack_weeks
    FROM (SELECT *, amount AS recharge FROM recharges UNION ALL BY NAME SELECT *, amount AS pack FROM purchases)
    WHERE day_key BETWEEN DATE '2024-01-22' AND DATE '2024-04-14'
    GROUP BY ALL
)
SELECT
    coalesce(t.lnofbsn_id, w.lnofbsn_id) AS lnofbsn_id, coalesce(t.msisdn, w.msisdn) AS msisdn,
    t.* EXCLUDE (lnofbsn_id, msisdn), w.* EXCLUDE (lnofbsn_id, msisdn)
FROM trend t
FULL JOIN ${four_week_outcomes} w ON w.lnofbsn_id IS NOT DISTINCT FROM t.lnofbsn_id AND w.msisdn = t.msisdn
