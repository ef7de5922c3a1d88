-- Each contract's list and tier, and the first step at which its price went missing.
WITH dated AS (
    SELECT DISTINCT contract_id, product_id, quantity,
        (SELECT max(eff_date) FROM dim_pricing WHERE prod_id = product_id AND eff_date <= contract_date) AS price_date
    FROM contract_orders
)
SELECT contract_id, price_date, min_qty, unit_price, unit_price::DECIMAL(38, 2) * quantity AS list_amount,
    CASE
        WHEN product_id NOT IN (SELECT prod_id FROM dim_pricing) THEN 'never_priced'
        WHEN price_date IS NULL THEN 'not_yet_priced'
        WHEN min_qty IS NULL THEN 'no_tier'
        WHEN unit_price IS NULL THEN 'no_unit_price'
        ELSE 'priced'
    END AS price_status
FROM dated
LEFT JOIN dim_pricing ON prod_id = product_id AND eff_date = price_date AND quantity BETWEEN min_qty AND max_qty
QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY min_qty DESC) = 1
