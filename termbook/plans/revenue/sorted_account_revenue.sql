-- The revenue of all paying accounts at each month end, in rising order.
WITH counting AS (
    SELECT contract_orders.*, last_day(first_day) AS month_end
    FROM contract_orders, generate_series(date_trunc('month', start_date), end_date, INTERVAL 1 MONTH) AS _(first_day)
    WHERE last_day(first_day) < end_date AND account_id IS NOT NULL
), accounts AS (
    SELECT account_id, month_end, coalesce(sum(contract_amount), 0) AS amount FROM counting GROUP BY ALL
)
SELECT month_end, list_sort(list(amount / 12)) AS revenue FROM accounts WHERE amount > 0 GROUP BY month_end
