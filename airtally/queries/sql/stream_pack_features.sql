-- The pack features per market and number for every staged week.
WITH packs AS (SELECT * FROM pack_stage WHERE domingo IS NOT NULL)
SELECT * FROM ${pack_feature_rows}
