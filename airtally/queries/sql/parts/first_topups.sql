-- The earliest-loaded row of each top-up, with the Sunday that closes its week.
SELECT *, day_key + (7 - isodow(day_key))::INT AS domingo
FROM topups
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY load_date) = 1
