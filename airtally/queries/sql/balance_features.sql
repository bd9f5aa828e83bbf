-- Daily balances of the week ending 2024-04-14.
WITH days AS (
    SELECT lnofbsn_id, msisdn, snapshot_date, max(balance) AS credit,
        lag(max(balance)) OVER (PARTITION BY lnofbsn_id, msisdn ORDER BY snapshot_date) AS previous
    FROM prepaid_snapshots
    WHERE msisdn IS NOT NULL AND balance IS NOT NULL AND snapshot_date BETWEEN DATE '2024-04-08' AND DATE '2024-04-14'
    GROUP BY lnofbsn_id, msisdn, snapshot_date
)
SELECT
    lnofbsn_id, DATE '2024-04-14' AS domingo, msisdn,
    count(*)::INT AS days_seen, (count(*) FILTER (credit <= 0))::INT AS days_empty,
    min(credit)::DOUBLE AS min_balance, avg(credit) AS avg_balance, max(credit)::DOUBLE AS max_balance,
    arg_max(credit, snapshot_date)::DOUBLE AS last_balance,
    sum(greatest(previous - credit, 0))::DOUBLE AS balance_drop
FROM days
GROUP BY lnofbsn_id, msisdn
