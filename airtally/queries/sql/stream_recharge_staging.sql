-- Daily recharge totals of all days.
WITH recharges AS ${counted_topups}
SELECT * REPLACE (monto::DOUBLE AS monto) FROM ${daily_recharges}
