-- The single-market week ending 2024-04-14.
WITH weeks AS (SELECT DATE '2024-04-14' AS fin),
population AS (SELECT 0 AS lnofbsn_id, msisdn, fin FROM ${active_numbers}),
recharges AS (SELECT * REPLACE (0 AS lnofbsn_id) FROM ${counted_topups}),
purchases AS (SELECT * REPLACE (0 AS lnofbsn_id) FROM ${counted_packs})
SELECT * EXCLUDE (lnofbsn_id) FROM ${week_overview}
