-- The top-ups that count where the time of day matters.
SELECT * FROM ${first_topups} WHERE msisdn IS NOT NULL AND event_ts IS NOT NULL AND amount > 0
