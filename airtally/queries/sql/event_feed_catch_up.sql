-- The new events of all deliveries, each from the first delivery that brings it.
SELECT * FROM ${unseen_events} QUALIFY load_date = min(load_date) OVER (PARTITION BY feed, event_id)
