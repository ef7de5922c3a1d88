-- Running positions of subscriptions without an order that has yet to start.
SELECT account_id, product_id, end_date, sum(quantity)::BIGINT AS active_quantity
FROM contract_orders AS term
WHERE start_date < DATE '2025-08-08' AND DATE '2025-08-08' < end_date AND NOT EXISTS (
    FROM contract_orders
    WHERE account_id = term.account_id AND product_id = term.product_id AND start_date >= DATE '2025-08-08'
)
GROUP BY ALL
