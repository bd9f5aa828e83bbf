-- Each of `weeks` as one row per subscriber, from `population`, `recharges` and `purchases`.
WITH stage AS ${daily_recharges},
packs AS (SELECT *, 1 AS pack_cantidad, amount AS pack_monto FROM purchases WHERE domingo IN (SELECT fin FROM weeks)),
r AS ${recharge_feature_rows},
p AS ${pack_feature_rows},
everyone AS (
    SELECT lnofbsn_id, fin, msisdn FROM population
    UNION SELECT lnofbsn_id, domingo, msisdn FROM r
    UNION SELECT lnofbsn_id, domingo, msisdn FROM p
)
SELECT
    e.lnofbsn_id, e.fin AS domingo, e.msisdn,
    ${last_monthly_run} AS last_monthly,
    a.msisdn IS NOT NULL AS in_population,
    r.* EXCLUDE (lnofbsn_id, domingo, msisdn),
    p.* EXCLUDE (lnofbsn_id, domingo, msisdn)
FROM everyone e
LEFT JOIN population a ON a.lnofbsn_id IS NOT DISTINCT FROM e.lnofbsn_id AND a.msisdn = e.msisdn AND a.fin = e.fin
LEFT JOIN r ON r.lnofbsn_id IS NOT DISTINCT FROM e.lnofbsn_id AND r.msisdn = e.msisdn AND r.domingo = e.fin
LEFT JOIN p ON p.lnofbsn_id IS NOT DISTINCT FROM e.lnofbsn_id AND p.msisdn = e.msisdn AND p.domingo = e.fin
