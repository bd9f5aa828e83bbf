-- One current row per subscriber of the loaded and the archived snapshots.
WITH snapshots AS (SELECT * FROM prepaid_snapshots UNION ALL BY NAME SELECT * FROM ${snapshot_backfill})
SELECT
    lnofbsn_id, msisdn, min(snapshot_date) OVER subscriber AS first_seen, snapshot_date AS last_seen,
    segment, balance, is_active
FROM ${deciding_snapshots}
WINDOW subscriber AS (PARTITION BY lnofbsn_id, msisdn)
QUALIFY snapshot_date = max(snapshot_date) OVER subscriber
