-- The sparse movements of an account's running subscriptions, summed and categorised.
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
    SELECT account_id, month_end, sum(opening) AS bop, sum(closing) AS eop FROM subscriptions GROUP BY ALL
)
SELECT account_id, month_end,
    eop / 12 AS cust_local_eop, bop / 12 AS cust_local_bop, (eop - bop) / 12 AS cust_local_chg,
    CASE
        WHEN bop = eop THEN 'No Change'
        WHEN bop IS NULL OR eop IS NULL OR greatest(bop, eop) <= 0 THEN 'Undefined'
        WHEN least(bop, eop) > 0 THEN if(bop < eop, 'Upsell', 'Downsell')
        ELSE if(bop < eop, 'New Customer', 'Lost Customer')
    END AS bridge_category
FROM moves
