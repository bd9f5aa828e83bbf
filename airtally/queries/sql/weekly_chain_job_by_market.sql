-- The per-market trend and window of the cutoff 2024-04-14.
WITH weeks AS (SELECT DATE '2024-03-17' AS fin),
population AS ${active_subscribers},
recharges AS ${counted_topups},
purchases AS ${counted_packs}
SELECT * FROM ${chain_overview}
