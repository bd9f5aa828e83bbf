-- The staged packs that the calendar row of 2024-04-14 reaches.
SELECT * FROM ${filter_cutoff} WHERE domingo IN (SELECT fin FROM run_calendar)
