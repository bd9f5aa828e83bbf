-- Each weekly cohort of first-time rechargers in every week up to 2024-05-19.
WITH recharges AS (SELECT *, min(domingo) OVER (PARTITION BY lnofbsn_id, msisdn) AS cohort FROM ${observed_topups}),
cohort_weeks AS (
    SELECT lnofbsn_id, cohort, count(DISTINCT msisdn) AS cohort_size,
        unnest(generate_series(0, (DATE '2024-05-19' - cohort) // 7))::INT AS weeks_since
    FROM recharges
    GROUP BY lnofbsn_id, cohort
)
SELECT
    c.lnofbsn_id, c.cohort, weeks_since, cohort_size, count(DISTINCT msisdn) AS rechargers,
    coalesce(sum(r.amount), 0)::DOUBLE AS amount, rechargers / cohort_size AS retention
FROM cohort_weeks c
LEFT JOIN recharges r
    ON r.lnofbsn_id IS NOT DISTINCT FROM c.lnofbsn_id AND r.cohort = c.cohort AND r.domingo = c.cohort + 7 * weeks_since
GROUP BY c.lnofbsn_id, c.cohort, weeks_since, cohort_size
