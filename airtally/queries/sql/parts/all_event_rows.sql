-- Every row of the four event tables, numbered per event in load order.
SELECT *, row_number() OVER (PARTITION BY table_name, event_id ORDER BY load_date) AS copy_number
FROM (
    SELECT 'topups' AS table_name, event_id, lnofbsn_id, msisdn, day_key, amount, load_date FROM topups
    UNION ALL SELECT 'adjustments', event_id, lnofbsn_id, msisdn, day_key, amount, load_date FROM adjustments
    UNION ALL SELECT 'low_balance', event_id, lnofbsn_id, msisdn, day_key, balance, load_date FROM low_balance
    UNION ALL SELECT 'pack_purchases', event_id, lnofbsn_id, msisdn, day_key, amount, load_date FROM pack_purchases
)
