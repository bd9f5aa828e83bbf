-- Low-balance alerts of the twelve weeks up to 2024-04-14.
WITH alerts AS (
    SELECT *, DATE '2024-04-14' - day_key AS age,
        age + dense_rank() OVER (PARTITION BY lnofbsn_id, msisdn ORDER BY day_key) AS run
    FROM ${first_alerts}
    WHERE msisdn IS NOT NULL AND age BETWEEN 0 AND 83
)
SELECT
    lnofbsn_id, DATE '2024-04-14' AS domingo, msisdn,
    count(*) FILTER (age <= 6) AS alerts_week,
    count(*) FILTER (age <= 27) AS alerts_x1,
    count(*) FILTER (age BETWEEN 28 AND 55) AS alerts_x2,
    count(*) FILTER (age >= 56) AS alerts_x3,
    count(DISTINCT day_key)::INT AS alert_days,
    max(run_days)::INT AS longest_run,
    avg(balance) AS avg_balance,
    max(day_key) AS last_day
FROM (SELECT *, count(DISTINCT day_key) OVER (PARTITION BY lnofbsn_id, msisdn, run) AS run_days FROM alerts)
GROUP BY lnofbsn_id, msisdn
