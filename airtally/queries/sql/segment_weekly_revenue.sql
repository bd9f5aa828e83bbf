-- Weekly recharges by the segment of the latest snapshot up to each recharge.
WITH segments AS (
    SELECT lnofbsn_id, msisdn, snapshot_date, max(segment) AS segment FROM prepaid_snapshots GROUP BY ALL
),
placed AS (
    SELECT t.*, s.snapshot_date IS NOT NULL AS matched, s.segment
    FROM ${counted_topups} t
    LEFT JOIN segments s
        ON s.lnofbsn_id IS NOT DISTINCT FROM t.lnofbsn_id AND s.msisdn = t.msisdn AND s.snapshot_date <= t.day_key
    QUALIFY row_number() OVER (PARTITION BY t.event_id ORDER BY s.snapshot_date DESC) = 1
)
SELECT
    lnofbsn_id, domingo, matched, segment,
    count(*) AS recharges, sum(amount)::DOUBLE AS amount, count(DISTINCT msisdn) AS rechargers
FROM placed
GROUP BY ALL
