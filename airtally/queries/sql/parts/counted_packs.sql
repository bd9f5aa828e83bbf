-- The pack purchases that count.
SELECT * FROM ${first_packs} WHERE msisdn IS NOT NULL AND day_key IS NOT NULL AND amount > 0
