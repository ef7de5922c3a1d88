-- Lapsed subscriptions, once for each band that holds their days since expiry.
WITH lapsed AS (
    SELECT account_id, product_id, max(end_date) AS last_end, (DATE '2025-08-08' - max(end_date))::INTEGER AS days
    FROM contract_orders
    GROUP BY account_id, product_id
    HAVING days > 0
)
SELECT account_id, product_id, min_days, last_end, days AS days_since_exp, recap_prob::DOUBLE * 0.01 AS act_recap_prob
FROM lapsed LEFT JOIN recap_bands ON days BETWEEN min_days AND max_days
