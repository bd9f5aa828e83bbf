-- Recharge totals per number and day.
SELECT msisdn, day_key, count(*) AS cantidad, sum(amount)::DOUBLE AS monto FROM ${recharge_extract} GROUP BY ALL
