-- The packs of the week ending 2024-04-14 per type.
SELECT
    lnofbsn_id, msisdn, domingo, pack_type,
    sum(pack_cantidad)::BIGINT AS packs, (sum(pack_monto) * 100)::DOUBLE AS cents, max(day_key) AS day_key
FROM ${join_week}
GROUP BY ALL
