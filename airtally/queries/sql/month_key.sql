-- Raw top-up rows per billing month.
SELECT strftime(day_key, '%Y%m') AS month_key, count(*) AS topup_rows FROM topups GROUP BY ALL
