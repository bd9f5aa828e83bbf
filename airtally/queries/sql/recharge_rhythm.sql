-- The gaps between each number's recharge days.
SELECT
    msisdn, count(*)::INT AS recharge_days, avg(gap) AS mean_gap, median(gap) AS median_gap, max(gap)::INT AS max_gap,
    (DATE '2024-05-19' - max(day_key))::INT AS idle_days,
    coalesce(idle_days > max_gap, false) AS overdue
FROM (
    SELECT *, day_key - lag(day_key) OVER (PARTITION BY msisdn ORDER BY day_key) AS gap
    FROM (SELECT DISTINCT msisdn, day_key FROM ${observed_topups})
)
GROUP BY msisdn
