-- Line counts and the audit message of every dated or delivered file.
WITH files AS (
    SELECT file_name, snapshot_date AS load_date FROM ${parse_day_key}
    UNION
    SELECT file_name, load_date FROM feed_lines WHERE file_name IN ('topup.csv', 'adjustment.csv', 'low_balance.csv')
),
lines AS (SELECT file_name, coalesce(load_date, snapshot_date) AS load_date, line_id, cause FROM ${checked_lines}),
counts AS (
    SELECT file_name, load_date, count(line_id) AS data_lines, count(cause) AS malformed_lines
    FROM files LEFT JOIN lines USING (file_name, load_date)
    WHERE load_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, '30-Dec-2024-08:00:00' AS run_stamp, ${audit_message} AS message FROM counts
