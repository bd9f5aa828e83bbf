-- The date in each subscriber file's name.
SELECT
    file_name, count(*) AS lines,
    try_strptime(regexp_extract(file_name, '^prepaid_([0-9]{8})\.csv$', 1), '%Y%m%d')::DATE AS snapshot_date
FROM snapshot_lines
GROUP BY file_name
