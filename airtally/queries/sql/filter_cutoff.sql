-- The staged packs of the week ending 2024-04-14.
SELECT * FROM pack_stage WHERE domingo = DATE '2024-04-14'
