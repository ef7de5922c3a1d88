-- The products on sale or in use, with their price list and the quantity curves that don't reach 100.
WITH running AS (
    FROM contract_orders WHERE start_date <= DATE '2025-08-08' AND DATE '2025-08-08' < end_date
), products AS (
    SELECT product_id FROM running UNION SELECT product_id FROM dim_products WHERE intro_date <= DATE '2025-08-08'
), described AS (
    SELECT product_id,
        (SELECT count(DISTINCT account_id) FROM running WHERE product_id = products.product_id) AS accounts,
        (SELECT max(eff_date) FROM dim_pricing WHERE prod_id = product_id AND eff_date <= DATE '2025-08-08')
            AS price_date,
        (
            SELECT coalesce(string_agg(needed, ',' ORDER BY needed), '')
            FROM unnest(['renewal_up', 'renewal_down', 'addon', 'recapture', 'new']) AS _(needed)
            WHERE NOT EXISTS (
                FROM quantity_curves JOIN dim_products USING (ptype_id)
                WHERE product_id = products.product_id AND curve = needed AND running_total >= 99.999999
            )
        ) AS incomplete_curves
    FROM products
)
SELECT *, price_date IS NOT NULL AND incomplete_curves = '' AS ready FROM described
