-- The new adjustments in the delivery of 2024-05-21.
SELECT * EXCLUDE (feed) FROM ${daily_events_job} WHERE feed = 'adjustment'
