-- Booked against list amounts of one-year contracts.
WITH priced AS (
    SELECT DISTINCT *, quantity * (
        SELECT arg_max_null(unit_price, min_qty)
        FROM dim_pricing
        WHERE prod_id = product_id AND quantity BETWEEN min_qty AND max_qty
            AND eff_date = (
                SELECT max(eff_date) FROM dim_pricing WHERE prod_id = product_id AND eff_date <= contract_date
            )
    )::DECIMAL(38, 2) AS listed
    FROM contract_orders
    WHERE end_date = start_date + INTERVAL 1 YEAR AND contract_amount IS NOT NULL AND quantity > 0
)
SELECT product_id, date_trunc('quarter', contract_date)::DATE AS booking_quarter, count(*) AS order_count,
    count(*) FILTER (contract_amount < listed) AS below_list,
    count(*) FILTER (contract_amount > listed) AS above_list,
    sum(contract_amount) AS booked_amount, sum(listed) AS list_amount, sum(contract_amount) / sum(listed) AS realization
FROM priced
WHERE listed > 0
GROUP BY ALL
