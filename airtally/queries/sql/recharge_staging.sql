-- Daily recharge totals of the twelve weeks up to 2024-04-14.
SELECT * FROM ${stream_recharge_staging} WHERE day_key BETWEEN DATE '2024-01-22' AND DATE '2024-04-14'
