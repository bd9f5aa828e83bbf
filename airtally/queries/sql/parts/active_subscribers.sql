-- For each `fin` in `weeks`, the subscribers active on their latest snapshot day up to it.
SELECT DISTINCT lnofbsn_id, msisdn, fin
FROM (
    SELECT lnofbsn_id, msisdn, fin, is_active
    FROM prepaid_snapshots JOIN weeks ON snapshot_date <= fin
    WHERE msisdn IS NOT NULL
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY fin, lnofbsn_id, msisdn)
)
WHERE is_active
