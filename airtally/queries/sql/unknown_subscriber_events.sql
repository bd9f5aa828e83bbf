-- Subscribers with events but without any snapshot.
SELECT
    table_name, lnofbsn_id, msisdn, count(*) AS events, min(day_key) AS first_day, max(day_key) AS last_day,
    EXISTS (SELECT * FROM prepaid_snapshots s WHERE s.msisdn = e.msisdn) AS known_elsewhere
FROM ${all_event_rows} e
WHERE copy_number = 1 AND msisdn IS NOT NULL AND NOT EXISTS (
    SELECT * FROM prepaid_snapshots s WHERE s.msisdn = e.msisdn AND s.lnofbsn_id IS NOT DISTINCT FROM e.lnofbsn_id
)
GROUP BY table_name, lnofbsn_id, msisdn
