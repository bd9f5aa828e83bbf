-- Credits and debits per subscriber and week.
SELECT
    lnofbsn_id, domingo, msisdn,
    count(*) FILTER (amount > 0) AS credit_count, sum(greatest(amount, 0))::DOUBLE AS credit_amount,
    count(*) FILTER (amount < 0) AS debit_count, sum(least(amount, 0))::DOUBLE AS debit_amount,
    sum(amount)::DOUBLE AS net_amount,
    count(DISTINCT nullif(upper(trim(reason, ' ')), '')) AS reasons,
    max(day_key) AS last_day
FROM ${first_adjustments}
WHERE msisdn IS NOT NULL AND day_key IS NOT NULL AND amount != 0
GROUP BY ALL
