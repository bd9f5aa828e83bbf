-- The alerts whose 24 hours had passed without a top-up by 2024-05-20.
SELECT event_id AS alert_id, msisdn, event_ts AS alert_ts, balance, event_ts + INTERVAL 24 HOUR AS deadline
FROM ${first_alerts} a
WHERE msisdn IS NOT NULL AND deadline <= TIMESTAMP '2024-05-20' AND NOT EXISTS (
    SELECT * FROM ${timed_topups} t
    WHERE t.msisdn = a.msisdn AND t.event_ts BETWEEN a.event_ts AND a.event_ts + INTERVAL 24 HOUR
)
