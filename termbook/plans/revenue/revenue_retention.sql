-- What the accounts that paid twelve months ago pay now.
WITH counting AS (
    SELECT contract_orders.*, last_day(first_day) AS month_end
    FROM contract_orders, generate_series(date_trunc('month', start_date), end_date, INTERVAL 1 MONTH) AS _(first_day)
    WHERE last_day(first_day) < end_date AND account_id IS NOT NULL
), accounts AS (
    SELECT account_id, month_end, coalesce(sum(contract_amount), 0) AS amount FROM counting GROUP BY ALL
), base AS (
    SELECT account_id, last_day(month_end + INTERVAL 12 MONTH) AS month_end, amount AS earlier
    FROM accounts
    WHERE amount > 0
)
SELECT month_end, count(*) AS base_accounts, sum(earlier) / 12 AS base_arr,
    sum(greatest(amount, 0)) / sum(earlier) AS net_retention,
    sum(least(greatest(amount, 0), earlier)) / sum(earlier) AS gross_retention,
    count(*) FILTER (amount > 0) / count(*) AS logo_retention
FROM base LEFT JOIN accounts USING (account_id, month_end)
WHERE month_end <= DATE '2025-07-31'
GROUP BY month_end
