-- The pack features per number for the week ending 2024-04-14.
WITH packs AS (SELECT * REPLACE (0 AS lnofbsn_id) FROM ${join_week})
SELECT * EXCLUDE (lnofbsn_id) FROM ${pack_feature_rows}
