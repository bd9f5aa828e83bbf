-- The pack features per market and number for every calendar week.
SELECT * FROM ${stream_pack_features} WHERE domingo IN (SELECT fin FROM run_calendar)
