WITH kept AS (
    SELECT account_id, min(contract_id) AS contract_id, contract_date, contract_amount, product_id, quantity,
        start_date, end_date
    FROM contract_orders
    WHERE contract_date <= coalesce((SELECT max(last_gen_date) FROM run_marker), DATE '9999-12-31')
    GROUP BY ALL
), dated AS (
    SELECT *, (SELECT max(eff_date) FROM dim_pricing WHERE prod_id = product_id AND eff_date <= contract_date) AS list
    FROM kept
), priced AS (
    SELECT *, (quantity * 100::DECIMAL(20, 0) * (
        SELECT arg_max_null(unit_price, min_qty) FROM dim_pricing
        WHERE prod_id = product_id AND eff_date = list AND quantity BETWEEN min_qty AND max_qty
    ))::HUGEINT AS cents
    FROM dated
), filled AS (
    SELECT *, coalesce(contract_amount, try_cast((
        CASE WHEN end_date = (start_date + INTERVAL 1 YEAR)::DATE THEN cents
        ELSE sign(cents) * ((2 * abs(cents) * (end_date - start_date) + 365) // 730) END
    )::DECIMAL(35, 0) * 0.01 AS DECIMAL(18, 2))) AS amount
    FROM priced
)
SELECT account_id, contract_id, contract_date, amount AS contract_amount, product_id, quantity, start_date, end_date,
    filled.contract_amount IS NULL AS amount_filled, customer_name,
    (SELECT entry_name FROM dim_names WHERE list_name = 'cust_type' AND entry_id = cust_type_id) AS cust_type_name,
    country_name,
    (SELECT entry_name FROM dim_names WHERE list_name = 'subregion' AND entry_id = subregion_id) AS subregion_name,
    (SELECT entry_name FROM dim_names WHERE list_name = 'region' AND entry_id = region_id) AS region_name,
    product_name,
    (SELECT entry_name FROM dim_names WHERE list_name = 'pfamily' AND entry_id = pfamily_id) AS pfamily_name,
    (SELECT entry_name FROM dim_names WHERE list_name = 'ptype' AND entry_id = ptype_id) AS ptype_name
FROM filled
JOIN dim_customers ON customer_id = account_id
JOIN dim_products USING (product_id)
LEFT JOIN dim_country USING (country_id)
WHERE amount IS NOT NULL AND quantity >= 1 AND end_date > start_date AND (contract_date < intro_date) IS NOT TRUE
