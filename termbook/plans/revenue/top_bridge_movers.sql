-- The ten largest gains and losses of each closed month.
WITH counting AS (
    SELECT contract_orders.*, last_day(first_day) AS month_end
    FROM contract_orders, generate_series(date_trunc('month', start_date), end_date, INTERVAL 1 MONTH) AS _(first_day)
    WHERE last_day(first_day) < end_date AND account_id IS NOT NULL
), moves AS (
    SELECT account_id, month_end, coalesce(sum(opening), 0) AS bop, coalesce(sum(closing), 0) AS eop
    FROM (
        SELECT account_id, month_end, 0 AS opening, contract_amount AS closing FROM counting
        UNION ALL
        SELECT account_id, last_day(month_end + 1), contract_amount, 0 FROM counting
    )
    GROUP BY ALL
)
SELECT month_end, if(eop > bop, 'gain', 'loss') AS direction,
    row_number() OVER (PARTITION BY month_end, eop > bop ORDER BY abs(eop - bop) DESC, account_id)::INTEGER
        AS mover_rank,
    account_id, customer_name, (eop - bop) / 12 AS arr_change
FROM moves LEFT JOIN dim_customers ON customer_id = account_id
WHERE eop <> bop AND month_end <= DATE '2025-07-31'
QUALIFY mover_rank <= 10
