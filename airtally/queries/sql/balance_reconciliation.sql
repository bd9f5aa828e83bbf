-- Successive balances with the money events between them.
WITH pairs AS (
    SELECT lnofbsn_id, msisdn, snapshot_date AS from_date, lead(snapshot_date) OVER by_day AS to_date,
        max(balance) AS opening, lead(max(balance)) OVER by_day AS closing
    FROM prepaid_snapshots
    WHERE msisdn IS NOT NULL AND balance IS NOT NULL
    GROUP BY lnofbsn_id, msisdn, snapshot_date
    WINDOW by_day AS (PARTITION BY lnofbsn_id, msisdn ORDER BY snapshot_date)
    QUALIFY to_date IS NOT NULL
),
moved AS (
    SELECT p.*,
        coalesce(sum(amount) FILTER (table_name = 'topups' AND amount > 0), 0) AS bought,
        coalesce(sum(amount) FILTER (table_name = 'adjustments'), 0) AS corrected,
        coalesce(sum(amount) FILTER (table_name = 'pack_purchases' AND amount > 0), 0) AS spent
    FROM pairs p
    LEFT JOIN ${all_event_rows} e
        ON e.copy_number = 1 AND e.lnofbsn_id IS NOT DISTINCT FROM p.lnofbsn_id AND e.msisdn = p.msisdn
        AND e.day_key > from_date AND e.day_key <= to_date
    GROUP BY ALL
)
SELECT
    * EXCLUDE (bought, corrected, spent),
    bought::DOUBLE AS recharged, corrected::DOUBLE AS adjusted, spent::DOUBLE AS pack_spend,
    (bought + opening + corrected - spent - closing)::DOUBLE AS implied_usage, implied_usage < 0 AS unexplained
FROM moved
