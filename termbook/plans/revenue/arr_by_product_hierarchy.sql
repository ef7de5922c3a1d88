-- Revenue, seats and distinct accounts for every combination of product family and type.
WITH counting AS (
    SELECT contract_orders.*, last_day(first_day) AS month_end
    FROM contract_orders, generate_series(date_trunc('month', start_date), end_date, INTERVAL 1 MONTH) AS _(first_day)
    WHERE last_day(first_day) < end_date
), totals AS (
    SELECT month_end, pfamily_id, ptype_id,
        ['family_type', 'family', 'type', 'total'][1 + grouping(pfamily_id, ptype_id)] AS product_level,
        coalesce(sum(contract_amount), 0) / 12 AS monthly_arr,
        coalesce(sum(quantity), 0)::BIGINT AS seats,
        count(DISTINCT account_id) AS accounts
    FROM counting LEFT JOIN dim_products USING (product_id)
    GROUP BY month_end, CUBE (pfamily_id, ptype_id)
)
SELECT month_end, product_level, pfamily_id, ptype_id,
    (SELECT entry_name FROM dim_names WHERE list_name = 'pfamily' AND entry_id = pfamily_id) AS pfamily_name,
    (SELECT entry_name FROM dim_names WHERE list_name = 'ptype' AND entry_id = ptype_id) AS ptype_name,
    monthly_arr, seats, accounts
FROM totals
