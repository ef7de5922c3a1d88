-- The accounts that first paid in one month, in every month since.
WITH counting AS (
    SELECT contract_orders.*, last_day(first_day) AS month_end
    FROM contract_orders, generate_series(date_trunc('month', start_date), end_date, INTERVAL 1 MONTH) AS _(first_day)
    WHERE last_day(first_day) < end_date AND account_id IS NOT NULL
), accounts AS (
    SELECT account_id, month_end, coalesce(sum(contract_amount), 0) AS amount FROM counting GROUP BY ALL
), paying AS (
    SELECT *, min(month_end) OVER (PARTITION BY account_id) AS cohort_month FROM accounts WHERE amount > 0
), months AS (
    SELECT cohort_month, date_diff('month', cohort_month, month_end) AS age, count(*) AS payers, sum(amount) AS amount
    FROM paying
    GROUP BY ALL
), grid AS (
    SELECT cohort_month, payers AS cohort_accounts, amount AS first_amount,
        unnest(generate_series(0, date_diff('month', cohort_month, DATE '2025-07-31'))) AS age
    FROM months
    WHERE months.age = 0
)
SELECT cohort_month, age::INTEGER AS months_since, cohort_accounts, coalesce(payers, 0) AS paying_accounts,
    coalesce(amount, 0) / 12 AS monthly_arr,
    coalesce(payers, 0) / cohort_accounts AS account_share,
    coalesce(amount, 0) / first_amount AS arr_share
FROM grid LEFT JOIN months USING (cohort_month, age)
