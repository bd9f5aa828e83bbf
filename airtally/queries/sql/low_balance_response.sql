-- Each alert with its number's first top-up in the next 168 hours.
SELECT
    a.event_id AS alert_id, a.msisdn, a.event_ts AS alert_ts, t.event_id AS topup_id, t.amount,
    (epoch_us(t.event_ts) - epoch_us(a.event_ts)) // 1000000 AS wait_seconds
FROM ${first_alerts} a
LEFT JOIN ${timed_topups} t ON t.msisdn = a.msisdn AND t.event_ts BETWEEN a.event_ts AND a.event_ts + INTERVAL 168 HOUR
WHERE a.msisdn IS NOT NULL AND a.event_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY a.event_id ORDER BY t.event_ts, t.event_id) = 1
