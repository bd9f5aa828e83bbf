-- The new events in the delivery of 2024-05-21.
SELECT * FROM ${unseen_events} WHERE load_date = DATE '2024-05-21'
