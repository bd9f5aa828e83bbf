-- The numbers active on 2024-04-14.
WITH weeks AS (SELECT DATE '2024-04-14' AS fin)
SELECT msisdn, fin AS dna_mo_key FROM ${active_numbers}
