-- Last year's expiries that were known 60 days ahead, and whether they renewed.
SELECT DISTINCT account_id, product_id, end_date, EXISTS (
    FROM contract_orders
    WHERE account_id = term.account_id AND product_id = term.product_id AND start_date = term.end_date
) AS renewed
FROM contract_orders AS term
WHERE account_id IS NOT NULL AND end_date - contract_date >= 60
    AND end_date BETWEEN DATE '2024-08-08' AND DATE '2025-08-07'
