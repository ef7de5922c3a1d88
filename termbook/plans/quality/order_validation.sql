-- The contracts that break a rule, with all their reasons.
SELECT contract_id,
    concat_ws(
        ',',
        if(account_id IS NULL, 'no_account', NULL),
        if(account_id IS NOT NULL AND customer_id IS NULL, 'unknown_account', NULL),
        if(product.product_id IS NULL, 'unknown_product', NULL),
        if(contract_amount IS NULL, 'no_amount', NULL),
        if(quantity >= 1, NULL, 'bad_quantity'),
        if(start_date < end_date, NULL, 'bad_term'),
        if(contract_date < intro_date, 'before_launch', NULL)
    ) AS reasons,
    count(*) AS copies
FROM contract_orders
LEFT JOIN dim_customers ON customer_id = account_id
LEFT JOIN dim_products AS product ON product.product_id = contract_orders.product_id
WHERE reasons <> ''
GROUP BY ALL
