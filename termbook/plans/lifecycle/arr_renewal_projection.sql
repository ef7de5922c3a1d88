-- Contracted revenue of the next 36 month ends, and what the open positions add by renewing.
WITH terms AS (
    SELECT * FROM contract_orders WHERE account_id IS NOT NULL AND start_date < end_date
), positions AS (
    SELECT product_id, end_date, coalesce(sum(contract_amount), 0) AS amount, EXISTS (
        FROM terms WHERE account_id = term.account_id AND product_id = term.product_id AND start_date = term.end_date
    ) AS renewed
    FROM terms AS term
    GROUP BY account_id, product_id, end_date
), open AS (
    FROM positions WHERE end_date >= DATE '2025-08-08' AND NOT renewed
), rates AS (
    SELECT product_id, coalesce(avg(renewed::INTEGER) FILTER (end_date < DATE '2025-08-08'), 0) AS rate
    FROM positions SEMI JOIN open USING (product_id)
    GROUP BY product_id
), grid AS (
    SELECT *, last_day(DATE '2025-08-08' + to_months(unnest(range(36))::INTEGER)) AS month_end FROM rates
)
SELECT product_id, month_end, (
    SELECT coalesce(sum(contract_amount), 0) / 12
    FROM terms
    WHERE product_id = grid.product_id AND start_date <= month_end AND month_end < end_date
) AS contracted_arr, (
    SELECT coalesce(fsum(amount / 12 * pow(rate, date_diff('month', end_date, month_end) // 12 + 1)), 0)
    FROM open
    WHERE product_id = grid.product_id AND end_date <= month_end
) AS renewal_arr
FROM grid
