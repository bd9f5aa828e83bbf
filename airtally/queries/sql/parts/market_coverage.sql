-- Each market's subscribers in `snapshots` on each of `days` from its first on, against its last healthy day.
WITH RECURSIVE listed AS (
    SELECT snapshot_date, lnofbsn_id, msisdn, count(DISTINCT is_active) = 2 AS disputed
    FROM snapshots
    WHERE msisdn IS NOT NULL
    GROUP BY ALL
),
counts AS (
    SELECT d.snapshot_date, m.lnofbsn_id, count(msisdn) AS subscribers, count(*) FILTER (l.disputed) AS disputed,
        row_number() OVER (PARTITION BY m.lnofbsn_id ORDER BY d.snapshot_date) AS nth
    FROM days d
    JOIN (SELECT lnofbsn_id, min(snapshot_date) AS first_day FROM snapshots GROUP BY ALL) m ON d.snapshot_date >= first_day
    LEFT JOIN listed l ON l.snapshot_date = d.snapshot_date AND l.lnofbsn_id IS NOT DISTINCT FROM m.lnofbsn_id
    GROUP BY d.snapshot_date, m.lnofbsn_id
),
compared AS (
    SELECT *, 0::BIGINT AS subscribers_before FROM counts WHERE nth = 1
    UNION ALL
    SELECT c.*, if(p.subscribers < 0.9 * p.subscribers_before, p.subscribers_before, p.subscribers)
    FROM compared p JOIN counts c ON c.lnofbsn_id IS NOT DISTINCT FROM p.lnofbsn_id AND c.nth = p.nth + 1
)
SELECT * EXCLUDE (nth),
    CASE WHEN subscribers = 0 THEN 'missing' WHEN subscribers < 0.9 * subscribers_before THEN 'short' ELSE 'ok' END
        AS status
FROM compared
