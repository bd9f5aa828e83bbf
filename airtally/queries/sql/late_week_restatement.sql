-- The subscriber weeks with a top-up that was loaded after the week's Monday run.
SELECT
    lnofbsn_id, domingo, msisdn,
    count(*) FILTER (load_date <= domingo + 1) AS published_count,
    coalesce(sum(amount) FILTER (load_date <= domingo + 1), 0)::DOUBLE AS published_amount,
    count(*) AS restated_count,
    sum(amount)::DOUBLE AS restated_amount,
    max(load_date) AS last_arrival
FROM ${counted_topups}
GROUP BY lnofbsn_id, domingo, msisdn
HAVING max(load_date) > domingo + 1
