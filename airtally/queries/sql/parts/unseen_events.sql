-- The delivered events that their feed's table does not hold under another load date.
SELECT * EXCLUDE (line_id)
FROM ${delivered_events} d
WHERE NOT EXISTS (
    SELECT * FROM ${all_event_rows} h
    WHERE h.table_name IN (d.feed, d.feed || 's') AND h.event_id = d.event_id AND h.load_date != d.load_date
)
