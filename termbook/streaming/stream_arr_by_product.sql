-- Each product's recurring revenue at every month end.
WITH counting AS (
    SELECT contract_orders.*, last_day(first_day) AS month_end
    FROM contract_orders, generate_series(date_trunc('month', start_date), end_date, INTERVAL 1 MONTH) AS _(first_day)
    WHERE last_day(first_day) < end_date
)
SELECT product_id, month_end, count(*) AS order_rows, sum(contract_amount) / 12 AS monthly_arr
FROM counting
GROUP BY ALL
