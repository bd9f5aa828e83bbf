-- The well-formed lines of the subscriber file of 2024-05-22.
SELECT * FROM ${snapshot_backfill} WHERE snapshot_date = DATE '2024-05-22'
