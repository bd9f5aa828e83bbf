-- The subscriber file of 2024-05-22 with its markets.
SELECT * FROM ${daily_snapshot_job}
