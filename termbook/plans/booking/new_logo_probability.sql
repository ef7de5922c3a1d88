-- The planned new logos of each launched product, as a percentage per day of a month of 31 days.
WITH on_sale AS (
    SELECT product_id, ptype_id, date_diff('month', intro_date, DATE '2025-08-08')::INTEGER AS age
    FROM dim_products
    WHERE intro_date <= DATE '2025-08-08'
)
SELECT product_id, age AS months_since_launch, least(age, 12) AS months_fix, (
    SELECT new_logos_per_month / 31 * 100
    FROM new_logos_curve AS plan
    WHERE plan.ptype_id = on_sale.ptype_id AND plan.months_since_launch = least(age, 12)
) AS prob
FROM on_sale
