-- The Sundays that bound the three bands of every staged week.
SELECT
    fin, fin - 21 AS x1_oldest, fin AS x1_newest,
    fin - 49 AS x2_oldest, fin - 28 AS x2_newest, fin - 77 AS x3_oldest, fin - 56 AS x3_newest
FROM ${staged_weeks}
