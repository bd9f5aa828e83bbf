-- Each subscriber's state in every week, the shares of the moves between states, and twelve steps with them.
WITH RECURSIVE recharge_weeks AS (
    SELECT lnofbsn_id, msisdn, list(DISTINCT (domingo - DATE '2024-04-14') // 7) AS recharged
    FROM ${observed_topups}
    WHERE day_key <= DATE '2024-04-14'
    GROUP BY ALL
),
states AS (
    SELECT lnofbsn_id, msisdn, step, least(step - list_max([w FOR w IN recharged IF w <= step]), 4) AS state
    FROM (SELECT *, unnest(generate_series(list_min(recharged), 0)) AS step FROM recharge_weeks)
),
chances AS (
    SELECT lnofbsn_id, state, next_state, count(*) / sum(count(*)) OVER (PARTITION BY lnofbsn_id, state) AS chance
    FROM (SELECT *, lead(state) OVER (PARTITION BY lnofbsn_id, msisdn ORDER BY step) AS next_state FROM states)
    WHERE next_state IS NOT NULL
    GROUP BY lnofbsn_id, state, next_state
),
projected AS (
    SELECT lnofbsn_id, step, state, count(*)::DOUBLE AS expected FROM states WHERE step = 0 GROUP BY ALL
    UNION ALL
    SELECT p.lnofbsn_id, p.step + 1, coalesce(c.next_state, p.state), sum(p.expected * coalesce(c.chance, 1))
    FROM projected p LEFT JOIN chances c ON c.lnofbsn_id IS NOT DISTINCT FROM p.lnofbsn_id AND c.state = p.state
    WHERE p.step < 12
    GROUP BY ALL
),
cells AS (
    SELECT *, unnest(range(5))::INT AS idle_weeks
    FROM (SELECT lnofbsn_id, unnest(range(13))::INT AS weeks_ahead FROM recharge_weeks GROUP BY lnofbsn_id)
)
SELECT c.*, coalesce(p.expected, 0) AS subscribers
FROM cells c
LEFT JOIN projected p
    ON p.lnofbsn_id IS NOT DISTINCT FROM c.lnofbsn_id AND p.step = weeks_ahead AND p.state = idle_weeks
