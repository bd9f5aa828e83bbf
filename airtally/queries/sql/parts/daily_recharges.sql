-- Daily totals of the top-ups in `recharges`.
SELECT lnofbsn_id, msisdn, domingo, isodow(day_key)::INT AS dia, day_key, count(*) AS cantidad, sum(amount) AS monto
FROM recharges
GROUP BY ALL
