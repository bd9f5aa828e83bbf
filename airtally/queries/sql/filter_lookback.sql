-- The staged recharges of the twelve weeks up to 2024-04-14.
SELECT * FROM recharge_stage WHERE domingo BETWEEN DATE '2024-01-28' AND DATE '2024-04-14'
