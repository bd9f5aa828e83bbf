-- Each event file of each day against that file's previous delivery.
WITH lines AS (SELECT file_name, load_date, line_text FROM ${checked_lines} WHERE load_date IS NOT NULL),
deliveries AS (
    SELECT *, lag(load_date) OVER (PARTITION BY file_name ORDER BY load_date) AS previous
    FROM (SELECT DISTINCT file_name, load_date FROM lines)
),
compared AS (
    SELECT file_name, load_date, EXISTS (
        SELECT * FROM lines p WHERE p.file_name = l.file_name AND p.load_date = d.previous AND p.line_text = l.line_text
    ) AS repeated
    FROM lines l JOIN deliveries d USING (file_name, load_date)
),
expected AS (
    SELECT unnest(['topup.csv', 'adjustment.csv', 'low_balance.csv']) AS file_name, day::DATE AS load_date
    FROM (SELECT unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY)) AS day FROM feed_lines)
)
SELECT
    file_name, load_date, count(repeated) AS data_lines, count(*) FILTER (repeated) AS repeated_lines,
    CASE WHEN data_lines = 0 THEN 'missing' WHEN repeated_lines = data_lines THEN 'stale' ELSE 'fresh' END AS status
FROM expected LEFT JOIN compared USING (file_name, load_date)
GROUP BY file_name, load_date
