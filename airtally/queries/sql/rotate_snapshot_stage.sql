-- The files of 2024-05-20 to 2024-05-22, without the middle one if the last has come.
SELECT * FROM ${snapshot_backfill}
WHERE snapshot_date BETWEEN DATE '2024-05-20' AND DATE '2024-05-22'
    AND NOT (snapshot_date = DATE '2024-05-21' AND EXISTS ${scan_dated_files})
