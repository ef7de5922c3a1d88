-- Each subscription's month against the previous calendar month.
WITH counting AS (
    SELECT contract_orders.*, last_day(first_day) AS month_end
    FROM contract_orders, generate_series(date_trunc('month', start_date), end_date, INTERVAL 1 MONTH) AS _(first_day)
    WHERE last_day(first_day) < end_date
), moves AS (
    SELECT account_id, product_id, month_end, coalesce(sum(opening), 0) AS bop, coalesce(sum(closing), 0) AS eop
    FROM (
        SELECT account_id, product_id, month_end, 0 AS opening, contract_amount AS closing FROM counting
        UNION ALL
        SELECT account_id, product_id, last_day(month_end + 1), contract_amount, 0 FROM counting
    )
    GROUP BY ALL
)
SELECT account_id, product_id, month_end,
    eop / 12 AS arr_local_eop, bop / 12 AS arr_local_bop, (eop - bop) / 12 AS arr_local_chg
FROM moves
