-- Moves between the types of successive pack purchases.
WITH purchases AS (
    SELECT *, if(pack_type IN ('DATA', 'VOICE', 'VOICEDATA', 'VOICESMSDATA'), pack_type, 'OTHER') AS family
    FROM ${first_packs}
    WHERE msisdn IS NOT NULL AND event_ts IS NOT NULL AND amount > 0
),
pairs AS (
    SELECT lnofbsn_id, family AS from_type, lead(family) OVER in_order AS to_type,
        (epoch_us(lead(event_ts) OVER in_order) - epoch_us(event_ts)) / 3.6e9 AS waited
    FROM purchases
    WINDOW in_order AS (PARTITION BY lnofbsn_id, msisdn ORDER BY event_ts, event_id)
)
SELECT
    lnofbsn_id, from_type, to_type, count(*) AS moves,
    count(*) / sum(count(*)) OVER (PARTITION BY lnofbsn_id, from_type) AS share,
    avg(waited) AS mean_hours
FROM pairs
WHERE to_type IS NOT NULL
GROUP BY lnofbsn_id, from_type, to_type
