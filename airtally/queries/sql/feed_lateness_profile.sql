-- Days from billing day to first load, per event table and week.
SELECT
    table_name, domingo, count(*) AS events,
    count(*) FILTER (delay <= 2) AS within_two_days,
    count(*) FILTER (load_date > domingo + 1) AS after_weekly_run,
    list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_delay,
    max(delay) AS max_delay
FROM (
    SELECT *, day_key + (7 - isodow(day_key))::INT AS domingo, (load_date - day_key)::INT AS delay
    FROM ${all_event_rows}
    WHERE copy_number = 1 AND day_key IS NOT NULL
)
GROUP BY table_name, domingo
