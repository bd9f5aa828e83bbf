-- The audit message of each archived event file.
SELECT *, ${audit_message} AS message FROM (SELECT DISTINCT file_name, load_date FROM feed_lines)
