-- The per-market week ending 2024-04-14.
WITH weeks AS (SELECT DATE '2024-04-14' AS fin),
population AS ${active_subscribers},
recharges AS ${counted_topups},
purchases AS ${counted_packs}
SELECT * FROM ${week_overview}
