-- Each priced term's unearned share at the beginning and at the end of every month that it touches.
WITH shares AS (
    SELECT product_id, contract_amount, last_day(first_day) AS month_end, start_date >= first_day AS starts,
        least((end_date - first_day::DATE) / (end_date - start_date), 1) AS unearned_before,
        greatest((end_date - last_day(first_day) - 1) / (end_date - start_date), 0) AS unearned_after
    FROM contract_orders,
        generate_series(date_trunc('month', start_date), end_date - 1, INTERVAL 1 MONTH) AS _(first_day)
    WHERE start_date < end_date AND contract_amount IS NOT NULL
)
SELECT product_id, month_end, sum(if(starts, contract_amount, 0)) AS billed,
    fsum(contract_amount * (unearned_before - unearned_after)) AS earned,
    fsum(contract_amount * unearned_after) AS "deferred"
FROM shares
GROUP BY ALL
