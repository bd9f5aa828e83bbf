-- The earliest-loaded row of each low-balance alert, with its week.
SELECT *, day_key + (7 - isodow(day_key))::INT AS domingo
FROM low_balance
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY load_date) = 1
