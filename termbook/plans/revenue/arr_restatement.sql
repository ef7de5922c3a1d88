-- Closed months as known at their end, and as known now.
WITH counting AS (
    SELECT contract_orders.*, last_day(first_day) AS month_end
    FROM contract_orders, generate_series(date_trunc('month', start_date), end_date, INTERVAL 1 MONTH) AS _(first_day)
    WHERE last_day(first_day) < end_date
)
SELECT product_id, month_end,
    coalesce(sum(contract_amount) FILTER (contract_date <= month_end), 0) / 12 AS reported_arr,
    coalesce(sum(contract_amount), 0) / 12 AS restated_arr,
    coalesce(sum(contract_amount) FILTER (contract_date > month_end), 0) / 12 AS adjustment,
    count(*) FILTER (contract_date > month_end) AS backdated_rows
FROM counting
WHERE month_end <= DATE '2025-07-31'
GROUP BY product_id, month_end
