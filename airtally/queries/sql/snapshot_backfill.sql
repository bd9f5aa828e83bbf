-- The well-formed lines of all dated subscriber files.
SELECT
    try_cast(fields[1] AS INT) AS lnofbsn_id,
    fields[2] AS msisdn,
    fields[3] AS segment,
    try_cast(fields[4] AS DECIMAL(18, 2)) AS balance,
    lower(fields[5]) = 'true' AS is_active,
    snapshot_date
FROM ${checked_lines}
WHERE snapshot_date IS NOT NULL AND cause IS NULL
