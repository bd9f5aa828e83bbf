-- The top-ups that count in the observed period.
SELECT * FROM ${counted_topups} WHERE day_key BETWEEN DATE '2023-11-06' AND DATE '2024-05-19'
