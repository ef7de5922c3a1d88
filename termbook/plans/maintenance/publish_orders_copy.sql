-- Every order as it is, repeats included.
SELECT account_id, contract_id, contract_date, contract_amount, product_id, quantity, start_date, end_date
FROM contract_orders
