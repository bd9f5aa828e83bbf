-- The recharge features of the rows in `stage` for each `fin` in `weeks`.
SELECT
    lnofbsn_id, fin AS domingo, msisdn,
    (sum(n) FILTER (age = 0))::BIGINT AS cantidad,
    (sum(paid) FILTER (age = 0))::DOUBLE AS monto,
    avg(n) FILTER (age = 0) AS avg_cantidad,
    avg(paid) FILTER (age = 0) AS avg_monto,
    sum(if(weekday = 1, n, 0))::BIGINT AS cantidad_lu, sum(if(weekday = 1, paid, 0))::DOUBLE AS monto_lu,
    sum(if(weekday = 2, n, 0))::BIGINT AS cantidad_ma, sum(if(weekday = 2, paid, 0))::DOUBLE AS monto_ma,
    sum(if(weekday = 3, n, 0))::BIGINT AS cantidad_mi, sum(if(weekday = 3, paid, 0))::DOUBLE AS monto_mi,
    sum(if(weekday = 4, n, 0))::BIGINT AS cantidad_ju, sum(if(weekday = 4, paid, 0))::DOUBLE AS monto_ju,
    sum(if(weekday = 5, n, 0))::BIGINT AS cantidad_vi, sum(if(weekday = 5, paid, 0))::DOUBLE AS monto_vi,
    sum(if(weekday = 6, n, 0))::BIGINT AS cantidad_sa, sum(if(weekday = 6, paid, 0))::DOUBLE AS monto_sa,
    sum(if(weekday = 7, n, 0))::BIGINT AS cantidad_do, sum(if(weekday = 7, paid, 0))::DOUBLE AS monto_do,
    max(day_key) AS ultima,
    avg(n) FILTER (band = 1) AS prep_rech_avgq_evt_x1,
    avg(paid) FILTER (band = 1) AS prep_rech_avgamt_x1,
    avg(ticket) FILTER (band = 1) AS prep_rech_tkt_x1,
    avg(n) FILTER (band = 2) AS prep_rech_avgq_evt_x2,
    avg(paid) FILTER (band = 2) AS prep_rech_avgamt_x2,
    avg(ticket) FILTER (band = 2) AS prep_rech_tkt_x2,
    avg(n) FILTER (band = 3) AS prep_rech_avgq_evt_x3,
    avg(paid) FILTER (band = 3) AS prep_rech_avgamt_x3,
    avg(ticket) FILTER (band = 3) AS prep_rech_tkt_x3
FROM (
    SELECT
        lnofbsn_id, msisdn, fin, day_key, cantidad AS n, monto AS paid,
        (monto::DOUBLE / nullif(cantidad, 0))::DECIMAL(38, 14) AS ticket,
        fin - domingo AS age,
        if(age = 0, dia, NULL) AS weekday,
        if(age % 28 <= 21, age // 28 + 1, NULL) AS band
    FROM stage JOIN weeks ON fin - domingo BETWEEN 0 AND 77
)
GROUP BY ALL
