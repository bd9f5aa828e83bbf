-- The pack features of every week among the rows in `packs`.
SELECT
    lnofbsn_id, domingo, msisdn,
    sum(n)::BIGINT AS pack_cantidad,
    sum(paid)::DOUBLE AS pack_monto,
    avg(n) AS pack_avg_cantidad,
    avg(paid) AS pack_avg_monto,
    any_value(n) FILTER (pack_type = 'DATA') AS pack_cantidad_data,
    any_value(paid::DOUBLE) FILTER (pack_type = 'DATA') AS pack_monto_data,
    any_value(n) FILTER (pack_type = 'VOICE') AS pack_cantidad_voice,
    any_value(paid::DOUBLE) FILTER (pack_type = 'VOICE') AS pack_monto_voice,
    any_value(n) FILTER (pack_type = 'VOICEDATA') AS pack_cantidad_voicedata,
    any_value(paid::DOUBLE) FILTER (pack_type = 'VOICEDATA') AS pack_monto_voicedata,
    any_value(n) FILTER (pack_type = 'VOICESMSDATA') AS pack_cantidad_voicesmsdata,
    any_value(paid::DOUBLE) FILTER (pack_type = 'VOICESMSDATA') AS pack_monto_voicesmsdata,
    max(last_day) AS pack_ultima
FROM (
    SELECT
        lnofbsn_id, domingo, msisdn, pack_type,
        sum(pack_cantidad)::BIGINT AS n, sum(pack_monto) AS paid, max(day_key) AS last_day
    FROM packs
    GROUP BY ALL
)
GROUP BY ALL
