-- What each member of `population` has in `recharges` in the 28 days after 2024-03-17.
SELECT
    p.lnofbsn_id, p.msisdn,
    count(r.amount) AS next_count,
    coalesce(sum(r.amount), 0)::DOUBLE AS next_amount,
    count(r.amount) = 0 AS no_recharge
FROM population p
LEFT JOIN recharges r
    ON r.lnofbsn_id IS NOT DISTINCT FROM p.lnofbsn_id AND r.msisdn = p.msisdn
    AND r.day_key BETWEEN DATE '2024-03-18' AND DATE '2024-04-14'
GROUP BY p.lnofbsn_id, p.msisdn
