-- The calendar with a new row for the week ending 2024-04-14.
SELECT week_start, fin, last_monthly, status FROM run_calendar WHERE fin != DATE '2024-04-14'
UNION ALL
SELECT DATE '2024-04-08', DATE '2024-04-14', ${last_monthly_run}, 'VA'
