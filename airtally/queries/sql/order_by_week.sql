-- Pack totals of every staged week, oldest first.
SELECT lnofbsn_id, msisdn, domingo, sum(pack_cantidad)::BIGINT AS pack_cantidad, sum(pack_monto)::DOUBLE AS pack_monto
FROM pack_stage
GROUP BY ALL
ORDER BY domingo NULLS FIRST, msisdn NULLS FIRST
