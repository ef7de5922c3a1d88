-- Each add-on size for each candidate, at the tier of the enlarged position and prorated.
WITH running AS (
    SELECT account_id, product_id, end_date, sum(quantity)::BIGINT AS active_quantity
    FROM contract_orders AS term
    WHERE start_date < DATE '2025-08-08' AND DATE '2025-08-08' < end_date AND NOT EXISTS (
        FROM contract_orders
        WHERE account_id = term.account_id AND product_id = term.product_id AND start_date >= DATE '2025-08-08'
    )
    GROUP BY ALL
), offers AS (
    SELECT account_id, product_id, end_date, quantity AS addon_quantity, active_quantity + quantity AS pricing_quantity
    FROM running JOIN dim_products USING (product_id) JOIN quantity_curves USING (ptype_id)
    WHERE curve = 'addon' AND account_id IS NOT NULL
), priced AS (
    SELECT *, (
        SELECT arg_max_null(unit_price, min_qty)
        FROM dim_pricing
        WHERE prod_id = product_id AND pricing_quantity BETWEEN min_qty AND max_qty
            AND eff_date = (
                SELECT max(eff_date) FROM dim_pricing WHERE prod_id = product_id AND eff_date <= DATE '2025-08-08'
            )
    ) AS unit_price
    FROM offers
), exact AS (
    SELECT *, (unit_price::DECIMAL(38, 2) * 100)::HUGEINT * addon_quantity * (end_date - DATE '2025-08-08') AS cent_days
    FROM priced
)
SELECT * EXCLUDE (cent_days), (sign(cent_days) * ((abs(cent_days) + 182) // 365) * 0.01)::DECIMAL(18, 2) AS quote_amount
FROM exact
