-- The population stability index of each history feature against the week ending 2024-01-28.
WITH feature_values AS (
    SELECT * FROM (SELECT domingo, COLUMNS('recency_days|count_x.|amount_x.')::DOUBLE FROM ${no_recharge_history})
    UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (domingo))))
),
deciles AS (
    SELECT feature, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (
        SELECT feature, list(value ORDER BY value) AS sorted
        FROM feature_values
        WHERE domingo = DATE '2024-01-28'
        GROUP BY feature
    )
),
binned AS (
    SELECT feature, domingo, list(len([edge FOR edge IN edges IF edge < value])) AS bins
    FROM feature_values JOIN deciles USING (feature)
    GROUP BY feature, domingo
),
shares AS (
    SELECT feature, domingo, bin, len(bins) AS subscribers,
        (len([b FOR b IN bins IF b = bin]) + 0.5) / (len(bins) + 5) AS share
    FROM (SELECT *, unnest(range(10)) AS bin FROM binned)
)
SELECT p.feature, p.domingo, p.subscribers, sum((p.share - q.share) * ln(p.share / q.share)) AS psi
FROM shares p JOIN shares q USING (feature, bin)
WHERE q.domingo = DATE '2024-01-28' AND p.domingo > q.domingo
GROUP BY ALL
