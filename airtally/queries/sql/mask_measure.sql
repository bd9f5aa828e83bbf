-- Each staged recharge's amount under its band.
SELECT *,
    if(age <= 21, monto, NULL) AS monto_x1,
    if(age BETWEEN 28 AND 49, monto, NULL) AS monto_x2,
    if(age >= 56, monto, NULL) AS monto_x3
FROM ${join_lookback}
