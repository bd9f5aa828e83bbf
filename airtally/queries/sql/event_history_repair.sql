-- What keeping one row per event removes, per table and load date.
SELECT
    table_name, load_date, count(*) AS rows_before,
    count(*) FILTER (copy_number = 1) AS rows_kept,
    count(*) FILTER (copy_number > 1) AS rows_removed,
    count(*) FILTER (amount IS DISTINCT FROM kept_amount) AS rows_amended,
    coalesce(sum(amount) FILTER (copy_number > 1), 0)::DOUBLE AS removed_amount
FROM (
    SELECT *, first_value(amount) OVER (PARTITION BY table_name, event_id ORDER BY copy_number) AS kept_amount
    FROM ${all_event_rows}
)
GROUP BY ALL
