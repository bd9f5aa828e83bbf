-- Pack totals per number, day and type.
SELECT msisdn, day_key, pack_type, count(*) AS pack_cantidad, sum(amount)::DOUBLE AS pack_monto
FROM ${pack_extract}
GROUP BY ALL
