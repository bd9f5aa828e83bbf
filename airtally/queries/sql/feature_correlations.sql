-- Correlations between the recharge features of the week ending 2024-04-14, on a signed logarithmic scale.
WITH damped AS (SELECT subscriber, feature, sign(value) * ln(1 + abs(value)) AS value FROM ${recharge_feature_values})
SELECT
    a.feature AS feature_a, b.feature AS feature_b, count(a.value + b.value) AS pairs,
    CASE WHEN count(DISTINCT a.value) FILTER (b.value IS NOT NULL) > 1
        AND count(DISTINCT b.value) FILTER (a.value IS NOT NULL) > 1
        THEN corr(a.value, b.value)
    END AS correlation
FROM damped a JOIN damped b ON a.subscriber IS NOT DISTINCT FROM b.subscriber AND a.feature < b.feature
GROUP BY a.feature, b.feature
