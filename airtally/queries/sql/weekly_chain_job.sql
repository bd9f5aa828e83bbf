-- The single-market trend and window of the cutoff 2024-04-14.
WITH weeks AS (SELECT DATE '2024-03-17' AS fin),
population AS (SELECT 0 AS lnofbsn_id, msisdn FROM ${active_numbers}),
recharges AS (SELECT * REPLACE (0 AS lnofbsn_id) FROM ${counted_topups}),
purchases AS (SELECT * REPLACE (0 AS lnofbsn_id) FROM ${counted_packs})
SELECT * EXCLUDE (lnofbsn_id) FROM ${chain_overview}
