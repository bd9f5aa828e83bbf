-- Sessions of three or more top-ups that are at most 600 seconds apart.
WITH marked AS (
    SELECT *, lag(event_ts) OVER (PARTITION BY msisdn ORDER BY event_ts) AS previous,
        previous IS NULL OR event_ts > previous + INTERVAL 600 SECOND AS opens
    FROM ${timed_topups}
)
SELECT msisdn, first_ts, max(event_ts) AS last_ts, count(*) AS recharges, sum(amount)::DOUBLE AS amount
FROM (SELECT *, max(event_ts) FILTER (opens) OVER (PARTITION BY msisdn ORDER BY event_ts) AS first_ts FROM marked)
GROUP BY msisdn, first_ts
HAVING count(*) >= 3
