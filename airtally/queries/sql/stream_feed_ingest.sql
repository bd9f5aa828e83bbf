-- The first valid line of each delivered event.
SELECT * EXCLUDE (line_id)
FROM ${delivered_events}
QUALIFY row_number() OVER (PARTITION BY feed, event_id ORDER BY load_date, line_id) = 1
