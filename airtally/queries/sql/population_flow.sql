-- Every subscriber's status on every Sunday, counted by how it changed.
WITH weeks AS (SELECT unnest(generate_series(DATE '2023-11-12', DATE '2024-05-19', INTERVAL 7 DAY))::DATE AS fin),
subscriber_weeks AS (
    SELECT *, unnest((SELECT list(fin) FROM weeks)) AS domingo
    FROM (SELECT DISTINCT lnofbsn_id, msisdn FROM prepaid_snapshots WHERE msisdn IS NOT NULL)
),
statuses AS (
    SELECT s.lnofbsn_id, s.domingo, a.fin IS NOT NULL AS is_in,
        lag(a.fin) OVER by_week IS NOT NULL AS was_in, count(a.fin) OVER by_week AS weeks_in
    FROM subscriber_weeks s
    LEFT JOIN ${active_subscribers} a
        ON a.lnofbsn_id IS NOT DISTINCT FROM s.lnofbsn_id AND a.msisdn = s.msisdn AND a.fin = s.domingo
    WINDOW by_week AS (PARTITION BY s.lnofbsn_id, s.msisdn ORDER BY s.domingo)
)
SELECT
    lnofbsn_id, domingo, count(*) FILTER (is_in) AS active,
    count(*) FILTER (is_in AND weeks_in = 1) AS newcomers,
    count(*) FILTER (is_in AND weeks_in > 1 AND NOT was_in) AS returners,
    count(*) FILTER (was_in AND NOT is_in) AS leavers
FROM statuses
GROUP BY ALL
