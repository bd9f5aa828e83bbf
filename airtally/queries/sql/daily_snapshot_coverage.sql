-- The coverage of the daily snapshots on every day from their first to their last.
WITH snapshots AS (SELECT * FROM daily_snapshots),
days AS (
    SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM snapshots
)
SELECT * FROM ${market_coverage}
