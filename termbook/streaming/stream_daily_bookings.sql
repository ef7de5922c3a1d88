-- Contracts, seats and amounts per contract date and product.
SELECT contract_date, product_id, count(*) AS order_count, count(*) FILTER (contract_amount IS NULL) AS unpriced_orders,
    coalesce(sum(quantity), 0)::BIGINT AS seats, coalesce(sum(contract_amount), 0) AS amount
FROM (SELECT DISTINCT * FROM contract_orders)
GROUP BY ALL
