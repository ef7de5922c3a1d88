-- The accounts' monthly changes, summed by kind between the company's opening and closing.
WITH counting AS (
    SELECT contract_orders.*, last_day(first_day) AS month_end
    FROM contract_orders, generate_series(date_trunc('month', start_date), end_date, INTERVAL 1 MONTH) AS _(first_day)
    WHERE last_day(first_day) < end_date
), moves AS (
    SELECT account_id, month_end, coalesce(sum(opening), 0) AS bop, coalesce(sum(closing), 0) AS eop
    FROM (
        SELECT account_id, month_end, 0 AS opening, contract_amount AS closing FROM counting
        UNION ALL
        SELECT account_id, last_day(month_end + 1), contract_amount, 0 FROM counting
    )
    GROUP BY ALL
)
SELECT month_end,
    sum(bop) / 12 AS opening,
    sum(if(bop <= 0 AND eop > 0, eop - bop, 0)) / 12 AS new_arr,
    sum(if(bop > 0 AND eop > bop, eop - bop, 0)) / 12 AS upsell_arr,
    sum(if(eop > 0 AND eop < bop, eop - bop, 0)) / 12 AS downsell_arr,
    sum(if(bop > 0 AND eop <= 0, eop - bop, 0)) / 12 AS lost_arr,
    sum(if(bop <= 0 AND eop <= 0, eop - bop, 0)) / 12 AS other_arr,
    sum(eop) / 12 AS closing,
    count(*) FILTER (bop <= 0 AND eop > 0) AS new_accounts,
    count(*) FILTER (bop > 0 AND eop <= 0) AS lost_accounts
FROM moves
GROUP BY month_end
