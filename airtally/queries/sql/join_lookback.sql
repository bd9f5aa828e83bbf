-- The staged recharges that the calendar row of 2024-04-14 reaches.
SELECT s.*, fin, (fin - domingo)::INT AS age FROM ${filter_lookback} s JOIN run_calendar ON fin = DATE '2024-04-14'
