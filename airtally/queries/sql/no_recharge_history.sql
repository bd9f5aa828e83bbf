-- Behaviour as known at the time and the four-week outcome, for the Sundays from 2024-01-28 to 2024-04-21.
WITH weeks AS (SELECT unnest(generate_series(DATE '2024-01-28', DATE '2024-04-21', INTERVAL 7 DAY))::DATE AS fin)
SELECT
    fin AS domingo, msisdn,
    coalesce(min(known_age) FILTER (known_age >= 0), 84)::INT AS recency_days,
    count(*) FILTER (known_age BETWEEN 0 AND 27) AS count_x1,
    count(*) FILTER (known_age BETWEEN 28 AND 55) AS count_x2,
    count(*) FILTER (known_age BETWEEN 56 AND 83) AS count_x3,
    coalesce(sum(amount) FILTER (known_age BETWEEN 0 AND 27), 0)::DOUBLE AS amount_x1,
    coalesce(sum(amount) FILTER (known_age BETWEEN 28 AND 55), 0)::DOUBLE AS amount_x2,
    coalesce(sum(amount) FILTER (known_age BETWEEN 56 AND 83), 0)::DOUBLE AS amount_x3,
    count(*) FILTER (day_key > fin) = 0 AS no_recharge
FROM (
    SELECT a.fin, a.msisdn, t.day_key, t.amount, if(t.load_date <= a.fin + 1, a.fin - t.day_key, NULL) AS known_age
    FROM ${active_numbers} a
    LEFT JOIN ${counted_topups} t ON t.msisdn = a.msisdn AND t.day_key BETWEEN a.fin - 83 AND a.fin + 28
)
GROUP BY fin, msisdn
