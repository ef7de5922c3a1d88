-- Each product's revenue as known at the end of January, and what it really was in the six months after.
WITH counting AS (
    SELECT contract_orders.*, last_day(first_day) AS month_end
    FROM contract_orders, generate_series(date_trunc('month', start_date), end_date, INTERVAL 1 MONTH) AS _(first_day)
    WHERE last_day(first_day) < end_date
), baselines AS (
    SELECT product_id, sum(contract_amount) / 12 AS baseline_arr,
        last_day(DATE '2025-01-31' + to_months(unnest(generate_series(1, 6))::INTEGER)) AS ahead
    FROM counting
    WHERE month_end = DATE '2025-01-31' AND contract_date <= month_end
    GROUP BY product_id
    HAVING baseline_arr > 0
)
SELECT product_id, ahead AS month_end, baseline_arr, (
    SELECT coalesce(sum(contract_amount), 0) / 12
    FROM counting
    WHERE product_id = baselines.product_id AND counting.month_end = ahead
) AS actual_arr
FROM baselines
