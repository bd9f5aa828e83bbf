-- Fifths of each market by recency, frequency and amount.
SELECT
    lnofbsn_id, msisdn, recency_days, recharges, paid::DOUBLE AS amount,
    (1 + 5 * (rank() OVER (market ORDER BY recency_days DESC) - 1) // count(*) OVER market)::INT AS recency_score,
    (1 + 5 * (rank() OVER (market ORDER BY recharges) - 1) // count(*) OVER market)::INT AS frequency_score,
    (1 + 5 * (rank() OVER (market ORDER BY paid) - 1) // count(*) OVER market)::INT AS amount_score
FROM (
    SELECT lnofbsn_id, msisdn,
        (DATE '2024-04-14' - max(day_key))::INT AS recency_days, count(*) AS recharges, sum(amount) AS paid
    FROM ${counted_topups}
    WHERE day_key BETWEEN DATE '2024-01-22' AND DATE '2024-04-14'
    GROUP BY lnofbsn_id, msisdn
)
WINDOW market AS (PARTITION BY lnofbsn_id)
