-- The top-ups that count in the twelve weeks up to 2024-04-14.
SELECT msisdn, day_key, amount FROM ${counted_topups} WHERE day_key BETWEEN DATE '2024-01-22' AND DATE '2024-04-14'
