-- The staged rows that break each rule.
WITH staged AS (
    SELECT 'recharge_stage' AS table_name, * FROM recharge_stage
    UNION ALL BY NAME
    SELECT 'pack_stage' AS table_name, * RENAME (pack_cantidad AS cantidad, pack_monto AS monto) FROM pack_stage
),
failures AS (
    SELECT table_name, unnest([
        if(lnofbsn_id IS NULL OR msisdn IS NULL, 'missing_key', NULL),
        if(domingo IS NULL OR day_key IS NULL, 'missing_date', NULL),
        if(domingo != day_key + (7 - isodow(day_key))::INT, 'wrong_week', NULL),
        if(day_key IS NOT NULL AND dia IS DISTINCT FROM isodow(day_key), 'wrong_dia', NULL),
        if(coalesce(cantidad, 0) <= 0, 'bad_count', NULL),
        if(coalesce(monto, -1) < 0, 'bad_amount', NULL),
        if(row_number() OVER (PARTITION BY table_name, lnofbsn_id, msisdn, day_key, pack_type) > 1, 'extra_row', NULL)
    ]) AS rule
    FROM staged
),
rules AS (
    SELECT table_name, unnest([
        'missing_key', 'missing_date', 'wrong_week', 'wrong_dia', 'bad_count', 'bad_amount', 'extra_row'
    ]) AS rule
    FROM (VALUES ('recharge_stage'), ('pack_stage')) AS staging_tables (table_name)
)
SELECT
    table_name, rule,
    (SELECT count(*) FROM staged s WHERE s.table_name = r.table_name) AS checked_rows,
    (SELECT count(*) FROM failures f WHERE f.table_name = r.table_name AND f.rule = r.rule) AS failed_rows
FROM rules r
WHERE NOT (table_name = 'pack_stage' AND rule = 'wrong_dia')
