-- Every staged recharge row with its amount per recharge.
SELECT *, monto::DOUBLE / nullif(cantidad, 0) AS ticket FROM recharge_stage
