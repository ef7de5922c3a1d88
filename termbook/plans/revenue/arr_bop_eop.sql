-- Each month in which a subscription runs, against the last such month before it.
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
)
SELECT account_id, product_id, month_end,
    closing / 12 AS arr_local_eop, opening / 12 AS arr_local_bop, (closing - opening) / 12 AS arr_local_chg
FROM subscriptions
