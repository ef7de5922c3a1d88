-- The dense bridge of paying accounts, summed by customer type and region.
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
SELECT month_end, cust_type_id, region_id,
    CASE
        WHEN bop = eop THEN 'No Change'
        WHEN bop IS NULL OR eop IS NULL OR greatest(bop, eop) <= 0 THEN 'Undefined'
        WHEN least(bop, eop) > 0 THEN if(bop < eop, 'Upsell', 'Downsell')
        ELSE if(bop < eop, 'New Customer', 'Lost Customer')
    END AS bridge_category,
    count(*) AS accounts, sum(eop - bop) / 12 AS arr_change
FROM moves
LEFT JOIN dim_customers ON customer_id = account_id
LEFT JOIN dim_country USING (country_id)
WHERE bop > 0 OR eop > 0
GROUP BY ALL
