-- The list amount of each contract without an amount, prorated unless it runs exactly a year.
WITH priced AS (
    SELECT DISTINCT *, (
        SELECT arg_max_null(unit_price, min_qty)
        FROM dim_pricing
        WHERE prod_id = product_id AND quantity BETWEEN min_qty AND max_qty
            AND eff_date = (
                SELECT max(eff_date) FROM dim_pricing WHERE prod_id = product_id AND eff_date <= contract_date
            )
    ) AS unit_price,
        CASE
            WHEN end_date = start_date + INTERVAL 1 YEAR THEN 365
            WHEN end_date > start_date THEN end_date - start_date
        END AS days
    FROM contract_orders
    WHERE contract_amount IS NULL
), exact AS (
    SELECT *, (unit_price::DECIMAL(38, 2) * 100)::HUGEINT * quantity * days AS cent_days FROM priced
)
SELECT contract_id, unit_price,
    (sign(cent_days) * ((abs(cent_days) + 182) // 365) * 0.01)::DECIMAL(18, 2) AS filled_amount
FROM exact
