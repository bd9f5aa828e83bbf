-- Every data line of the archived files, split into `fields`, with the `cause` for which it is malformed, if any.
WITH lines AS (
    SELECT line_id, file_name, NULL::DATE AS load_date, line_text,
        'lnofbsn_id,msisdn,segment,balance,is_active' AS header
    FROM snapshot_lines
    UNION ALL
    SELECT line_id, file_name, load_date, line_text, CASE file_name
        WHEN 'topup.csv' THEN 'event_id,lnofbsn_id,msisdn,day_key,amount,event_ts'
        WHEN 'adjustment.csv' THEN 'event_id,lnofbsn_id,msisdn,day_key,amount,event_ts,reason'
        WHEN 'low_balance.csv' THEN 'event_id,lnofbsn_id,msisdn,day_key,balance,event_ts'
    END
    FROM feed_lines
),
split AS (
    SELECT *, string_split(header, ',') AS names, [
        nullif(if(regexp_full_match(field, '"([^"]|"")*"'), replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM lines
    WHERE line_text NOT IN ('', header)
)
SELECT line_id, file_name, load_date, line_text, fields,
    if(load_date IS NULL, try_strptime(regexp_extract(file_name, '^prepaid_([0-9]{8})\.csv$', 1), '%Y%m%d')::DATE, NULL)
        AS snapshot_date,
    if(len(fields) != len(names), 'field_count', [
        names[i] FOR i IN generate_series(1, len(names)) IF fields[i] IS NOT NULL AND NOT CASE
            WHEN names[i] = 'event_id'
                THEN regexp_full_match(fields[i], '-?\d+') AND try_cast(fields[i] AS BIGINT) IS NOT NULL
            WHEN names[i] = 'lnofbsn_id'
                THEN regexp_full_match(fields[i], '-?\d+') AND try_cast(fields[i] AS INT) IS NOT NULL
            WHEN names[i] IN ('amount', 'balance')
                THEN regexp_full_match(fields[i], '-?0*\d{1,16}(\.\d\d?)?')
            WHEN names[i] = 'is_active'
                THEN lower(fields[i]) IN ('true', 'false')
            WHEN names[i] = 'day_key'
                THEN regexp_full_match(fields[i], '\d{4}-\d\d-\d\d') AND try_cast(fields[i] AS DATE) IS NOT NULL
            WHEN names[i] = 'event_ts'
                THEN regexp_full_match(fields[i], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                    AND try_strptime(fields[i], '%Y-%m-%d %H:%M:%S') IS NOT NULL
            ELSE true
        END
    ][1]) AS cause
FROM split
