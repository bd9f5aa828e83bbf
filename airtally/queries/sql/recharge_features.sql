-- The recharge features per number for the week ending 2024-04-14.
WITH weeks AS (SELECT fin FROM run_calendar WHERE fin = DATE '2024-04-14'),
stage AS (SELECT * REPLACE (0 AS lnofbsn_id) FROM recharge_stage)
SELECT * EXCLUDE (lnofbsn_id) FROM ${recharge_feature_rows}
