-- Numbers with staged recharges in several markets.
SELECT
    msisdn, count(*)::INT AS markets, string_agg(lnofbsn_id::VARCHAR, ',' ORDER BY lnofbsn_id) AS market_list,
    first(lnofbsn_id ORDER BY paid DESC, lnofbsn_id) AS main_market,
    max(paid)::DOUBLE AS main_amount, (sum(paid) - max(paid))::DOUBLE AS other_amount
FROM (
    SELECT msisdn, lnofbsn_id, coalesce(sum(monto), 0) AS paid
    FROM ${filter_lookback}
    WHERE msisdn IS NOT NULL AND lnofbsn_id IS NOT NULL
    GROUP BY ALL
)
GROUP BY msisdn
HAVING count(*) > 1
