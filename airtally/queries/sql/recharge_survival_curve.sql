-- The Kaplan-Meier estimate over the spells between recharge days.
WITH spells AS (
    SELECT lnofbsn_id, lead(day_key) OVER (PARTITION BY lnofbsn_id, msisdn ORDER BY day_key) AS next_day,
        (coalesce(next_day, DATE '2024-05-19') - day_key)::INT AS idle_days
    FROM (SELECT DISTINCT lnofbsn_id, msisdn, day_key FROM ${observed_topups})
),
lengths AS (
    SELECT lnofbsn_id, idle_days, count(*) AS recharged, (
        SELECT count(*) FROM spells s
        WHERE s.lnofbsn_id IS NOT DISTINCT FROM e.lnofbsn_id AND s.idle_days >= e.idle_days
    ) AS at_risk
    FROM spells e
    WHERE next_day IS NOT NULL
    GROUP BY lnofbsn_id, idle_days
)
SELECT *, product(1 - recharged / at_risk) OVER (PARTITION BY lnofbsn_id ORDER BY idle_days) AS survival FROM lengths
