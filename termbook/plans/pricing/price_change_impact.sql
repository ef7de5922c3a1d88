-- The running seats valued by today's lists and by those of next January.
WITH running AS (
    SELECT product_id, sum(quantity)::BIGINT AS seats
    FROM contract_orders
    WHERE account_id IS NOT NULL AND start_date <= DATE '2025-08-08' AND DATE '2025-08-08' < end_date
    GROUP BY account_id, product_id
    HAVING seats > 0
), valued AS (
    SELECT product_id, seats * (
        SELECT arg_max_null(unit_price, min_qty)
        FROM dim_pricing
        WHERE prod_id = product_id AND seats BETWEEN min_qty AND max_qty
            AND eff_date = (
                SELECT max(eff_date) FROM dim_pricing WHERE prod_id = product_id AND eff_date <= DATE '2025-08-08'
            )
    )::DECIMAL(38, 2) AS today, seats * (
        SELECT arg_max_null(unit_price, min_qty)
        FROM dim_pricing
        WHERE prod_id = product_id AND seats BETWEEN min_qty AND max_qty
            AND eff_date = (
                SELECT max(eff_date) FROM dim_pricing WHERE prod_id = product_id AND eff_date <= DATE '2026-01-01'
            )
    )::DECIMAL(38, 2) AS january
    FROM running
)
SELECT product_id, count(*) AS subscriptions, count(*) FILTER (today IS NULL OR january IS NULL) AS unpriced,
    coalesce(sum(today) FILTER (january IS NOT NULL), 0) AS value_now,
    coalesce(sum(january) FILTER (today IS NOT NULL), 0) AS value_next,
    count(*) FILTER (january > today) AS dearer
FROM valued
GROUP BY product_id
