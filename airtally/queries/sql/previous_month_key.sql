-- Per delivery, the raw top-up rows from before the previous month.
SELECT load_date, strftime(first_day, '%Y%m') AS from_month, count(*) FILTER (day_key < first_day) AS older_rows
FROM (SELECT *, date_trunc('month', load_date) - INTERVAL 1 MONTH AS first_day FROM topups)
GROUP BY ALL
