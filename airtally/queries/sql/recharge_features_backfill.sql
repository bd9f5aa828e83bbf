-- The recharge features per market and number for every calendar week.
WITH weeks AS (SELECT fin FROM run_calendar), stage AS (SELECT * FROM recharge_stage)
SELECT * FROM ${recharge_feature_rows}
