-- All but the most frequent spelling of each number that has several.
WITH spellings AS (
    SELECT msisdn, count(*) AS rows, ltrim(trim(msisdn, ' '), '+0') AS digits
    FROM (SELECT msisdn FROM ${all_event_rows} UNION ALL SELECT msisdn FROM prepaid_snapshots)
    WHERE regexp_full_match(msisdn, ' *\+?0*[1-9]\d* *')
    GROUP BY msisdn
)
SELECT msisdn, rows, first_value(msisdn) OVER line AS usual_spelling, first_value(rows) OVER line AS usual_rows
FROM spellings
WINDOW line AS (PARTITION BY digits ORDER BY rows DESC, msisdn)
QUALIFY row_number() OVER line > 1
