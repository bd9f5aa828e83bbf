-- The typed fields of the archived event lines that are well-formed and have an id.
SELECT
    line_id, replace(file_name, '.csv', '') AS feed,
    try_cast(fields[1] AS BIGINT) AS event_id,
    try_cast(fields[2] AS INT) AS lnofbsn_id,
    fields[3] AS msisdn,
    try_cast(fields[4] AS DATE) AS day_key,
    try_cast(fields[5] AS DECIMAL(18, 2)) AS amount,
    try_cast(fields[6] AS TIMESTAMP) AS event_ts,
    fields[7] AS reason,
    load_date
FROM ${checked_lines}
WHERE load_date IS NOT NULL AND cause IS NULL AND fields[1] IS NOT NULL
