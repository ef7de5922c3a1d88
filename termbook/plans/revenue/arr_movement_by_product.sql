-- Every change of a live subscription's value, named by what came before it.
WITH counting AS (
    SELECT contract_orders.*, last_day(first_day) AS month_end
    FROM contract_orders, generate_series(date_trunc('month', start_date), end_date, INTERVAL 1 MONTH) AS _(first_day)
    WHERE last_day(first_day) < end_date AND account_id IS NOT NULL
), live AS (
    SELECT account_id, product_id, month_end, sum(contract_amount) AS amount
    FROM counting
    GROUP BY ALL
    HAVING amount > 0
), moves AS (
    SELECT account_id, product_id, month_end, coalesce(sum(opening), 0) AS bop, coalesce(sum(closing), 0) AS eop
    FROM (
        SELECT account_id, product_id, month_end, 0 AS opening, amount AS closing FROM live
        UNION ALL
        SELECT account_id, product_id, last_day(month_end + 1), amount, 0 FROM live
    )
    GROUP BY ALL
), named AS (
    SELECT *, CASE
        WHEN eop = 0 THEN 'lapse'
        WHEN bop > 0 THEN if(eop > bop, 'upsell', 'downsell')
        WHEN EXISTS (
            FROM live
            WHERE account_id = moves.account_id AND product_id = moves.product_id AND month_end < moves.month_end
        ) THEN 'recapture'
        WHEN EXISTS (FROM live WHERE account_id = moves.account_id AND month_end < moves.month_end) THEN 'cross_sell'
        ELSE 'new_logo'
    END AS movement
    FROM moves
    WHERE bop <> eop
)
SELECT month_end, product_id, movement, count(*) AS subscriptions, sum(eop - bop) / 12 AS arr_change
FROM named
GROUP BY ALL
