-- All pairs of a customer and a launched product, less those with an order.
SELECT customer_id, product_id FROM dim_customers, dim_products WHERE intro_date <= DATE '2025-08-08'
EXCEPT
SELECT account_id, product_id FROM contract_orders
