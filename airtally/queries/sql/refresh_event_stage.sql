-- The valid lines of the delivery of 2024-05-21.
SELECT * EXCLUDE (line_id) FROM ${delivered_events} WHERE load_date = DATE '2024-05-21'
