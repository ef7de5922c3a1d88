-- Revenue, running products and tenure of the accounts that pay at the last closed month end.
WITH marked AS (
    SELECT *, start_date <= DATE '2025-07-31' AND DATE '2025-07-31' < end_date AS runs
    FROM contract_orders
    WHERE account_id IS NOT NULL
)
SELECT account_id, sum(contract_amount) FILTER (runs) / 12 AS monthly_arr,
    count(DISTINCT product_id) FILTER (runs) AS products, (DATE '2025-07-31' - min(start_date))::INTEGER AS tenure_days
FROM marked
GROUP BY account_id
HAVING monthly_arr > 0
