-- The recharge days that no recharge followed within 28 days, up to 2024-05-19.
SELECT
    msisdn, day_key AS last_recharge, day_key + 28 AS lapsed_on,
    lead(day_key) OVER (PARTITION BY msisdn ORDER BY day_key) AS back_on
FROM (SELECT DISTINCT msisdn, day_key FROM ${observed_topups})
QUALIFY lapsed_on <= DATE '2024-05-19' AND (back_on IS NULL OR back_on > lapsed_on)
