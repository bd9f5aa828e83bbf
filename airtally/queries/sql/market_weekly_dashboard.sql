-- Weekly figures of the four feeds, per market and overall.
SELECT
    domingo, grouping(lnofbsn_id) = 1 AS all_markets, lnofbsn_id,
    count(*) FILTER (table_name = 'topups') AS recharges,
    coalesce(sum(amount) FILTER (table_name = 'topups'), 0)::DOUBLE AS recharge_amount,
    avg(amount) FILTER (table_name = 'topups') AS ticket,
    count(DISTINCT msisdn) FILTER (table_name = 'topups') AS rechargers,
    count(DISTINCT msisdn) FILTER (table_name = 'pack_purchases') AS pack_buyers,
    coalesce(sum(amount) FILTER (table_name = 'pack_purchases'), 0)::DOUBLE AS pack_amount,
    coalesce(sum(amount) FILTER (table_name = 'adjustments'), 0)::DOUBLE AS adjustment_amount,
    count(*) FILTER (table_name = 'low_balance') AS alerts
FROM (SELECT *, day_key + (7 - isodow(day_key))::INT AS domingo FROM ${all_event_rows})
WHERE copy_number = 1 AND msisdn IS NOT NULL AND day_key IS NOT NULL
    AND (amount > 0 OR table_name IN ('adjustments', 'low_balance'))
GROUP BY GROUPING SETS ((domingo, lnofbsn_id), (domingo))
