-- The pack purchases that count from March 2024 to 2024-04-14.
SELECT msisdn, day_key, pack_type, amount
FROM ${counted_packs}
WHERE day_key BETWEEN DATE '2024-03-01' AND DATE '2024-04-14'
