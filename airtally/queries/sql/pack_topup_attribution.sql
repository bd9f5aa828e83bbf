-- Each top-up with the packs whose latest top-up in the 72 hours before them it is.
WITH recharges AS ${timed_topups},
attributed AS (
    SELECT t.event_id, p.amount AS spent, (epoch_us(p.event_ts) - epoch_us(t.event_ts)) // 1000000 AS waited
    FROM ${first_packs} p
    JOIN recharges t ON t.msisdn = p.msisdn AND t.event_ts BETWEEN p.event_ts - INTERVAL 72 HOUR AND p.event_ts
    WHERE p.amount > 0
    QUALIFY row_number() OVER (PARTITION BY p.event_id ORDER BY t.event_ts DESC, t.event_id DESC) = 1
)
SELECT
    event_id AS topup_id, msisdn, amount,
    count(spent) AS packs, coalesce(sum(spent), 0)::DOUBLE AS pack_amount, min(waited) AS first_pack_seconds
FROM recharges LEFT JOIN attributed USING (event_id)
GROUP BY ALL
