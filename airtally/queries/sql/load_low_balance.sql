-- The new low-balance alerts in the delivery of 2024-05-21.
SELECT * EXCLUDE (feed, reason) RENAME (amount AS balance) FROM ${daily_events_job} WHERE feed = 'low_balance'
