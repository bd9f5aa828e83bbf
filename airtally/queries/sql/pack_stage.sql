-- Pack totals per number, day and type, with their week.
SELECT *, day_key + (7 - isodow(day_key))::INT AS domingo FROM ${pack_daily}
