-- The next four weeks of the subscribers active on 2024-03-17.
WITH weeks AS (SELECT DATE '2024-03-17' AS fin), population AS ${active_subscribers}, recharges AS ${counted_topups}
SELECT *, DATE '2024-03-17' AS window_start FROM ${four_week_outcomes}
