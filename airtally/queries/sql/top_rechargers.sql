-- The ten numbers with the greatest amount in each market and week.
SELECT
    lnofbsn_id, domingo, (row_number() OVER (market_week ORDER BY paid DESC, msisdn))::INT AS place,
    msisdn, recharges, paid::DOUBLE AS amount, paid / sum(paid) OVER market_week AS share
FROM (
    SELECT lnofbsn_id, domingo, msisdn, count(*) AS recharges, sum(amount) AS paid FROM ${counted_topups} GROUP BY ALL
)
WINDOW market_week AS (PARTITION BY lnofbsn_id, domingo)
QUALIFY place <= 10
