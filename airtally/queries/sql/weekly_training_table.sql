-- The subscribers active on the Sundays from 2024-01-28 to 2024-04-21, with their features and next four weeks.
WITH weeks AS (SELECT unnest(generate_series(DATE '2024-01-28', DATE '2024-04-21', INTERVAL 7 DAY))::DATE AS fin),
recharges AS ${counted_topups},
stage AS ${daily_recharges},
packs AS (SELECT *, 1 AS pack_cantidad, amount AS pack_monto FROM ${counted_packs}),
outcomes AS (
    SELECT
        a.lnofbsn_id, a.fin AS domingo, a.msisdn, count(amount) AS next_count,
        coalesce(sum(amount), 0)::DOUBLE AS next_amount, count(amount) = 0 AS no_recharge
    FROM ${active_subscribers} a
    LEFT JOIN recharges t
        ON t.lnofbsn_id IS NOT DISTINCT FROM a.lnofbsn_id AND t.msisdn = a.msisdn AND t.day_key - a.fin BETWEEN 1 AND 28
    GROUP BY a.lnofbsn_id, a.fin, a.msisdn
)
SELECT o.*, r.* EXCLUDE (lnofbsn_id, domingo, msisdn), p.* EXCLUDE (lnofbsn_id, domingo, msisdn)
FROM outcomes o
LEFT JOIN ${recharge_feature_rows} r
    ON r.lnofbsn_id IS NOT DISTINCT FROM o.lnofbsn_id AND r.msisdn = o.msisdn AND r.domingo = o.domingo
LEFT JOIN ${pack_feature_rows} p
    ON p.lnofbsn_id IS NOT DISTINCT FROM o.lnofbsn_id AND p.msisdn = o.msisdn AND p.domingo = o.domingo
