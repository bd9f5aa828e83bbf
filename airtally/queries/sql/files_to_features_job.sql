-- The per-market weeks ending 2024-05-26 and 2024-06-02, after all archived files have replaced their dates.
WITH all_snapshots AS (
    SELECT * FROM prepaid_snapshots
    WHERE strftime(snapshot_date, 'prepaid_%Y%m%d.csv') NOT IN (SELECT file_name FROM snapshot_lines)
    UNION ALL BY NAME SELECT * FROM ${snapshot_backfill}
),
all_topups AS (
    SELECT * FROM topups WHERE load_date NOT IN (SELECT load_date FROM feed_lines WHERE file_name = 'topup.csv')
    UNION ALL BY NAME SELECT * FROM ${event_feed_catch_up} WHERE feed = 'topup'
),
recharges AS (
    SELECT *, day_key + (7 - isodow(day_key))::INT AS domingo
    FROM all_topups
    QUALIFY msisdn IS NOT NULL AND day_key IS NOT NULL AND amount > 0 AND 1 = row_number() OVER (
        PARTITION BY event_id ORDER BY load_date, amount DESC, day_key DESC, msisdn DESC, lnofbsn_id DESC
    )
),
weeks AS (SELECT unnest([DATE '2024-05-26', DATE '2024-06-02']) AS fin),
population AS (WITH prepaid_snapshots AS (SELECT * FROM all_snapshots) SELECT * FROM ${active_subscribers}),
purchases AS ${counted_packs}
SELECT * FROM ${week_overview}
