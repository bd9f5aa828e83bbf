-- Daily pack totals from March 2024 to 2024-04-14.
SELECT lnofbsn_id, msisdn, domingo, day_key, pack_type, count(*) AS pack_cantidad, sum(amount)::DOUBLE AS pack_monto
FROM ${counted_packs}
WHERE day_key BETWEEN DATE '2024-03-01' AND DATE '2024-04-14'
GROUP BY ALL
