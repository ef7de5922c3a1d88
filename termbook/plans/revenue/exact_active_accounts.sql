-- Distinct accounts at each month end and over the last twelve, per product and overall.
WITH counting AS (
    SELECT contract_orders.*, last_day(first_day) AS month_end
    FROM contract_orders, generate_series(date_trunc('month', start_date), end_date, INTERVAL 1 MONTH) AS _(first_day)
    WHERE last_day(first_day) < end_date AND account_id IS NOT NULL
), remembered AS (
    SELECT DISTINCT account_id, product_id, last_day(month_end + to_months(age::INTEGER)) AS month_end, age = 0 AS runs
    FROM counting, range(12) AS _(age)
)
SELECT product_id, month_end, count(DISTINCT account_id) FILTER (runs) AS active_accounts,
    count(DISTINCT account_id) AS accounts_12m
FROM remembered
GROUP BY month_end, ROLLUP (product_id)
HAVING active_accounts > 0
