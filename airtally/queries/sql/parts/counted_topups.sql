-- The top-ups that count.
SELECT * FROM ${first_topups} WHERE msisdn IS NOT NULL AND day_key IS NOT NULL AND amount > 0
