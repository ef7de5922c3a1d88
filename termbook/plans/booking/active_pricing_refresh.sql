-- The newest list of each product among those that have taken effect.
SELECT DISTINCT ON (prod_id) prod_id AS product_id, eff_date AS price_date
FROM dim_pricing
WHERE eff_date <= DATE '2025-08-08'
ORDER BY prod_id, eff_date DESC
