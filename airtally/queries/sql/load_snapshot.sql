-- The subscriber file of 2024-05-22 without its markets.
SELECT * EXCLUDE (lnofbsn_id) FROM ${daily_snapshot_job}
