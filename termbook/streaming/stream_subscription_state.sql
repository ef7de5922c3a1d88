-- Each subscription's latest order, running seats and nearness to its end.
SELECT account_id, product_id, last(contract_id ORDER BY contract_date, contract_id) AS latest_contract_id,
    max(end_date) AS last_end,
    coalesce(sum(quantity) FILTER (start_date <= DATE '2025-08-08' AND DATE '2025-08-08' < end_date), 0)::BIGINT
        AS active_quantity,
    CASE
        WHEN last_end - DATE '2025-08-08' > 59 THEN 'covered'
        WHEN last_end >= DATE '2025-08-08' THEN 'expiring'
        WHEN last_end IS NOT NULL THEN 'lapsed'
        ELSE 'unknown'
    END AS status
FROM contract_orders
WHERE account_id IS NOT NULL
GROUP BY account_id, product_id
