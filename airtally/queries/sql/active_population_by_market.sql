-- The subscribers of each market active on 2024-04-14.
WITH weeks AS (SELECT DATE '2024-04-14' AS fin)
SELECT lnofbsn_id, msisdn, fin AS dna_mo_key FROM ${active_subscribers}
