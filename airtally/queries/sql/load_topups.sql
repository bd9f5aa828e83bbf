-- The new top-ups in the delivery of 2024-05-21.
SELECT * EXCLUDE (feed, reason) FROM ${daily_events_job} WHERE feed = 'topup'
