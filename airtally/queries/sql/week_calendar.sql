-- A calendar row for every staged week.
SELECT fin - 6 AS week_start, fin, ${last_monthly_run} AS last_monthly, 'VA' AS status FROM ${staged_weeks}
