-- Per delivery, the raw top-up rows up to the Sunday before it.
SELECT load_date, cutoff, count(*) FILTER (day_key <= cutoff) AS rows_in_closed_weeks
FROM (SELECT *, load_date - isodow(load_date)::INT AS cutoff FROM topups)
GROUP BY ALL
