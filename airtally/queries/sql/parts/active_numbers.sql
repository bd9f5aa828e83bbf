-- For each `fin` in `weeks`, the numbers active on their latest snapshot day of its month.
SELECT DISTINCT msisdn, fin
FROM (
    SELECT msisdn, fin, is_active
    FROM prepaid_snapshots JOIN weeks ON snapshot_date BETWEEN date_trunc('month', fin) AND fin
    WHERE msisdn IS NOT NULL
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY fin, msisdn)
)
WHERE is_active
