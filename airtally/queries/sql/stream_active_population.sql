-- Each subscriber's status on their latest snapshot day.
SELECT
    lnofbsn_id, msisdn, max(snapshot_date) AS last_seen, arg_max(active, snapshot_date) AS is_active,
    max(snapshot_date) FILTER (active) AS last_active
FROM (
    SELECT lnofbsn_id, msisdn, snapshot_date, coalesce(bool_or(is_active), false) AS active
    FROM prepaid_snapshots
    WHERE msisdn IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
