-- The newest readable date among the monthly tokens.
SELECT max(try_strptime(process_key, '%Y%m%d')::DATE)
FROM run_tokens
WHERE token = 'ABTMEN' AND regexp_full_match(process_key, '[0-9]{8}')
