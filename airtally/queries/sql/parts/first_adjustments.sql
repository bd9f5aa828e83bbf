-- The earliest-loaded row of each adjustment, with its week.
SELECT *, day_key + (7 - isodow(day_key))::INT AS domingo
FROM adjustments
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY load_date) = 1
