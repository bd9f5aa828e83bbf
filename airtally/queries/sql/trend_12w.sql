-- Staged totals and active weeks over the twelve Sundays up to 2024-04-14.
SELECT
    lnofbsn_id, DATE '2024-04-14' AS domingo, msisdn,
    coalesce(sum(recharges), 0)::BIGINT AS recharge_count,
    coalesce(sum(recharged), 0)::DOUBLE AS recharge_amount,
    (count(*) FILTER (recharges > 0))::INT AS recharge_weeks,
    coalesce(sum(packs), 0)::BIGINT AS pack_count,
    coalesce(sum(spent), 0)::DOUBLE AS pack_amount,
    (count(*) FILTER (packs > 0))::INT AS pack_weeks
FROM (
    SELECT
        lnofbsn_id, msisdn,
        sum(cantidad) AS recharges, sum(monto) AS recharged, sum(pack_cantidad) AS packs, sum(pack_monto) AS spent
    FROM (SELECT * FROM recharge_stage UNION ALL BY NAME SELECT * FROM pack_stage)
    WHERE domingo BETWEEN DATE '2024-01-28' AND DATE '2024-04-14' AND isodow(domingo) = 7
    GROUP BY lnofbsn_id, msisdn, domingo
)
GROUP BY lnofbsn_id, msisdn
