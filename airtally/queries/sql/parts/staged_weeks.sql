-- The Sundays that close a week with a staged recharge day.
SELECT DISTINCT day_key + (7 - isodow(day_key))::INT AS fin FROM recharge_stage WHERE day_key IS NOT NULL
