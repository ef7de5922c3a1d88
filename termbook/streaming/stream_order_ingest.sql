-- Each contract once, with the first reason why it can't be used.
SELECT DISTINCT account_id, contract_id, contract_date, contract_amount, product_id, quantity, start_date, end_date,
    CASE
        WHEN account_id IS NULL THEN 'no_account'
        WHEN product_id NOT IN (SELECT product_id FROM dim_products) THEN 'unknown_product'
        WHEN (start_date < end_date) IS NOT TRUE THEN 'bad_term'
    END AS reject_reason
FROM contract_orders
