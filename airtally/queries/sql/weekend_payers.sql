-- Twelve weeks of staged amounts by weekday.
SELECT
    lnofbsn_id, msisdn, sum(paid)::DOUBLE AS amount,
    sum(if(dia >= 6, paid, 0)) / sum(paid) AS weekend_share,
    2 * sum(if(dia >= 6, paid, 0)) > sum(paid) AS weekend_payer,
    first(dia ORDER BY paid DESC, dia) AS favourite_dia,
    max(paid) / sum(paid) AS favourite_share
FROM (
    SELECT lnofbsn_id, msisdn, dia, sum(monto) AS paid
    FROM ${filter_lookback}
    WHERE msisdn IS NOT NULL AND dia BETWEEN 1 AND 7 AND monto > 0
    GROUP BY ALL
)
GROUP BY ALL
