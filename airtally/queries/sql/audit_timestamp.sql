-- The newest top-up time of each delivery.
SELECT load_date, strftime(max(event_ts), '%d-%b-%Y-%H:%M:%S') AS newest_event FROM topups GROUP BY load_date
