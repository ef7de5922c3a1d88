-- Every order listed on every day of its term, and counted per product and day.
WITH in_force AS (
    SELECT product_id, start_date + unnest(range(end_date - start_date))::INTEGER AS active_date, quantity, account_id
    FROM contract_orders
), totals AS (
    SELECT product_id, active_date, sum(quantity) AS seats, count(*) AS order_rows,
        count(DISTINCT account_id) AS accounts
    FROM in_force
    GROUP BY ALL
), calendar AS (
    SELECT product_id, unnest(generate_series(min(active_date), max(active_date), INTERVAL 1 DAY))::DATE AS active_date
    FROM totals
    GROUP BY product_id
)
SELECT product_id, active_date,
    coalesce(seats, 0)::BIGINT AS seats, coalesce(order_rows, 0) AS order_rows, coalesce(accounts, 0) AS accounts
FROM calendar LEFT JOIN totals USING (product_id, active_date)
