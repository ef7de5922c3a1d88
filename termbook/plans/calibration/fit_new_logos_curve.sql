-- First-time buyers per product and observed month, by product type and age.
WITH observed AS (
    SELECT unnest(generate_series(date_trunc('month', min(contract_date)), DATE '2025-07-01', INTERVAL 1 MONTH))
        AS month
    FROM contract_orders
), logos AS (
    SELECT product_id, date_trunc('month', min(contract_date)) AS month
    FROM contract_orders
    WHERE account_id IS NOT NULL
    GROUP BY account_id, product_id
), pairs AS (
    SELECT ptype_id, least(date_diff('month', intro_date, month), 12)::INTEGER AS months_since_launch,
        (SELECT count(*) FROM logos WHERE product_id = dim_products.product_id AND month = observed.month) AS buyers
    FROM dim_products, observed
    WHERE ptype_id IS NOT NULL AND date_diff('month', intro_date, month) >= 1
)
SELECT ptype_id, months_since_launch, count(*) AS product_months, sum(buyers)::BIGINT AS new_logos,
    avg(buyers) AS fitted_per_month, any_value(new_logos_per_month) AS planned_per_month
FROM pairs LEFT JOIN new_logos_curve USING (ptype_id, months_since_launch)
GROUP BY ALL
