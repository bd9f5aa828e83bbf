-- The coverage of the loaded snapshots on the days that have any.
WITH snapshots AS (SELECT * FROM prepaid_snapshots), days AS (SELECT DISTINCT snapshot_date FROM snapshots)
SELECT * FROM ${market_coverage}
