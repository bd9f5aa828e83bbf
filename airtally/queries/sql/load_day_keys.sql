-- The snapshot days two and three days before each load date, and their files.
SELECT DISTINCT
    load_date, strftime(load_date - 2, '%Y%m%d') AS load_key, strftime(load_date - 3, '%Y%m%d') AS drop_key,
    'prepaid_' || load_key || '.csv' AS load_file, 'prepaid_' || drop_key || '.csv' AS drop_file
FROM topups
