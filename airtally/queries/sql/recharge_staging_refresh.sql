-- Daily recharge totals as known on 2024-04-08 up to February, and as known on 2024-04-15 from March on.
WITH recharges AS (
    SELECT * FROM ${counted_topups}
    WHERE day_key <= DATE '2024-04-14'
        AND load_date <= if(day_key < DATE '2024-03-01', DATE '2024-04-08', DATE '2024-04-15')
)
SELECT * REPLACE (monto::DOUBLE AS monto) FROM ${daily_recharges}
