-- The pack features per market and number for the week ending 2024-04-14.
SELECT * FROM ${pack_features_backfill} WHERE domingo = DATE '2024-04-14'
