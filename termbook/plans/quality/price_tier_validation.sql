-- Every quantity from 1 to 9999 tried against every list.
WITH lists AS (
    SELECT prod_id, eff_date, lead(eff_date) OVER (PARTITION BY prod_id ORDER BY eff_date) AS valid_until,
        count(*) AS tiers, count(*) FILTER (unit_price IS NULL) AS unpriced_tiers
    FROM dim_pricing
    GROUP BY prod_id, eff_date
), coverage AS (
    SELECT prod_id, eff_date, count(*) FILTER (seats BETWEEN min_qty AND max_qty) AS covering
    FROM dim_pricing, generate_series(1, 9999) AS _(seats)
    GROUP BY prod_id, eff_date, seats
), faults AS (
    SELECT prod_id, eff_date, count(*) FILTER (covering = 0) AS uncovered, count(*) FILTER (covering > 1) AS overlapping
    FROM coverage
    GROUP BY ALL
)
SELECT *, unpriced_tiers + uncovered + overlapping = 0 AS valid, (
    SELECT count(DISTINCT contract_id)
    FROM contract_orders
    WHERE product_id = prod_id AND contract_date >= eff_date AND coalesce(contract_date < valid_until, true)
) AS order_count
FROM lists JOIN faults USING (prod_id, eff_date)
