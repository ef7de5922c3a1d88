-- The categories that the sparse and the dense bridge give the same account and month, counted.
WITH counting AS (
    SELECT contract_orders.*, last_day(first_day) AS month_end
    FROM contract_orders, generate_series(date_trunc('month', start_date), end_date, INTERVAL 1 MONTH) AS _(first_day)
    WHERE last_day(first_day) < end_date
), subscriptions AS (
    SELECT account_id, product_id, month_end, sum(contract_amount) AS closing,
        lag(sum(contract_amount), 1, 0) OVER life AS opening
    FROM counting
    GROUP BY account_id, product_id, month_end
    WINDOW life AS (PARTITION BY account_id, product_id ORDER BY month_end)
), moves AS (
    SELECT account_id, month_end, coalesce(sum(opening), 0) AS bop, coalesce(sum(closing), 0) AS eop
    FROM (
        SELECT account_id, month_end, 0 AS opening, contract_amount AS closing FROM counting
        UNION ALL
        SELECT account_id, last_day(month_end + 1), contract_amount, 0 FROM counting
    )
    GROUP BY ALL
), both_forms AS (
    SELECT account_id, month_end, sum(opening) AS bop, sum(closing) AS eop, true AS is_sparse
    FROM subscriptions
    GROUP BY ALL
    UNION ALL
    SELECT account_id, month_end, bop, eop, false FROM moves
), named AS (
    SELECT *, CASE
        WHEN bop = eop THEN 'No Change'
        WHEN bop IS NULL OR eop IS NULL OR greatest(bop, eop) <= 0 THEN 'Undefined'
        WHEN least(bop, eop) > 0 THEN if(bop < eop, 'Upsell', 'Downsell')
        ELSE if(bop < eop, 'New Customer', 'Lost Customer')
    END AS category
    FROM both_forms
), paired AS (
    SELECT month_end, max(category) FILTER (is_sparse) AS sparse_category,
        max(category) FILTER (NOT is_sparse) AS dense_category
    FROM named
    GROUP BY account_id, month_end
)
SELECT *, count(*) AS accounts FROM paired GROUP BY ALL
