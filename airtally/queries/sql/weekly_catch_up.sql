-- Control totals of the per-market weeks that were started but have no token.
WITH weeks AS (
    SELECT fin FROM run_calendar
    WHERE isodow(fin) = 7
        AND NOT EXISTS (SELECT * FROM run_tokens WHERE token = 'ABTSEM' AND process_key = strftime(fin, '%Y%m%d'))
),
population AS ${active_subscribers},
recharges AS ${counted_topups},
purchases AS ${counted_packs}
SELECT
    fin AS domingo,
    (SELECT count(*) FROM population p WHERE p.fin = w.fin) AS population_rows,
    (SELECT count(DISTINCT (lnofbsn_id, msisdn)) FROM recharges WHERE fin - day_key BETWEEN 0 AND 83) AS recharge_rows,
    (SELECT count(DISTINCT (lnofbsn_id, msisdn)) FROM purchases p WHERE p.domingo = fin) AS pack_rows,
    (SELECT count(*) FROM recharges r WHERE r.domingo = fin) AS cantidad,
    (SELECT coalesce(sum(amount), 0)::DOUBLE FROM recharges r WHERE r.domingo = fin) AS monto,
    (SELECT count(*) FROM purchases p WHERE p.domingo = fin) AS pack_cantidad,
    (SELECT coalesce(sum(amount), 0)::DOUBLE FROM purchases p WHERE p.domingo = fin) AS pack_monto,
    1::BIGINT AS tokens
FROM weeks w
