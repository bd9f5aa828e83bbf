-- The subscribers active on 2024-04-14 with four weeks of all feeds.
WITH known AS (
    SELECT *, min(snapshot_date) OVER subscriber AS first_seen, max(snapshot_date) OVER subscriber AS last_seen
    FROM prepaid_snapshots
    WHERE msisdn IS NOT NULL AND snapshot_date <= DATE '2024-04-14'
    WINDOW subscriber AS (PARTITION BY lnofbsn_id, msisdn)
),
active AS (
    SELECT * FROM known
    WHERE is_active AND snapshot_date = last_seen
    QUALIFY row_number() OVER (
        PARTITION BY lnofbsn_id, msisdn ORDER BY balance DESC NULLS LAST, segment DESC NULLS LAST
    ) = 1
),
recent AS (
    SELECT *,
        if(table_name = 'topups' AND amount > 0, amount, NULL) AS recharge,
        if(table_name = 'pack_purchases' AND amount > 0, amount, NULL) AS pack,
        if(table_name = 'adjustments', amount, NULL) AS adjustment
    FROM ${all_event_rows}
    WHERE copy_number = 1 AND day_key BETWEEN DATE '2024-03-18' AND DATE '2024-04-14'
)
SELECT
    a.lnofbsn_id, DATE '2024-04-14' AS domingo, a.msisdn, segment, balance,
    (DATE '2024-04-14' - first_seen)::INT AS tenure_days,
    count(recharge) AS recharge_count, coalesce(sum(recharge), 0)::DOUBLE AS recharge_amount,
    count(pack) AS pack_count, coalesce(sum(pack), 0)::DOUBLE AS pack_amount,
    count(adjustment) AS adjustment_count, coalesce(sum(adjustment), 0)::DOUBLE AS adjustment_amount,
    count(*) FILTER (table_name = 'low_balance') AS alert_count,
    max(day_key) FILTER (recharge IS NOT NULL) AS last_recharge
FROM active a LEFT JOIN recent e ON e.lnofbsn_id IS NOT DISTINCT FROM a.lnofbsn_id AND e.msisdn = a.msisdn
GROUP BY ALL
