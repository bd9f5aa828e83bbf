-- The earliest-loaded row of each pack purchase, with its week and its cleaned type.
SELECT * REPLACE (upper(trim(pack_type, ' ')) AS pack_type), day_key + (7 - isodow(day_key))::INT AS domingo
FROM pack_purchases
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY load_date) = 1
