-- Each different malformed line of each file.
SELECT file_name, load_date, line_text, cause, count(*) AS copies
FROM ${checked_lines}
WHERE cause IS NOT NULL
GROUP BY ALL
