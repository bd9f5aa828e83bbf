-- The lines of the subscriber file of 2024-05-22.
SELECT DATE '2024-05-22' AS snapshot_date, line_text FROM snapshot_lines WHERE file_name = 'prepaid_20240522.csv'
