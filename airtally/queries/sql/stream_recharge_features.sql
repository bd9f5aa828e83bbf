-- The recharge features for the week ending 2024-04-14, whether or not the calendar lists it.
WITH weeks AS (SELECT DATE '2024-04-14' AS fin), stage AS (SELECT * FROM recharge_stage)
SELECT * FROM ${recharge_feature_rows}
