-- The runs of snapshots with the same segment and active flag.
WITH snapshots AS (SELECT * FROM prepaid_snapshots),
runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY lnofbsn_id, msisdn ORDER BY snapshot_date)
        - row_number() OVER (PARTITION BY lnofbsn_id, msisdn, segment, is_active ORDER BY snapshot_date) AS run
    FROM ${deciding_snapshots}
)
SELECT
    lnofbsn_id, msisdn, min(snapshot_date) AS valid_from,
    lead(min(snapshot_date)) OVER (PARTITION BY lnofbsn_id, msisdn ORDER BY min(snapshot_date)) AS valid_to,
    segment, is_active, count(*) AS snapshots
FROM runs
GROUP BY lnofbsn_id, msisdn, segment, is_active, run
