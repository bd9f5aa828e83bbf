-- Of a subscriber's rows in `snapshots` on one day, the one that counts.
SELECT *
FROM snapshots
WHERE msisdn IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY lnofbsn_id, msisdn, snapshot_date
    ORDER BY is_active DESC NULLS LAST, balance DESC NULLS LAST, segment DESC NULLS LAST
) = 1
