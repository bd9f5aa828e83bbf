-- Recharge totals per number and day, with week and weekday.
SELECT *, day_key + (7 - isodow(day_key))::INT AS domingo, isodow(day_key)::INT AS dia FROM ${recharge_daily}
