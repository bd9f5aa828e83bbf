-- The staged recharges of the week ending 2024-04-14.
SELECT * FROM recharge_stage WHERE domingo = DATE '2024-04-14'
