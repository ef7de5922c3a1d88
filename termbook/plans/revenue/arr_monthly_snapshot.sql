-- A twelfth of the amounts that count at each month end, per subscription.
WITH counting AS (
    SELECT contract_orders.*, last_day(first_day) AS month_end
    FROM contract_orders, generate_series(date_trunc('month', start_date), end_date, INTERVAL 1 MONTH) AS _(first_day)
    WHERE last_day(first_day) < end_date
)
SELECT account_id, product_id, month_end, sum(contract_amount)::DOUBLE / 12 AS monthly_arr_local
FROM counting
GROUP BY ALL
