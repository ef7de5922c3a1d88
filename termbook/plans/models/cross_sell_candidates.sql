-- The products that each account lacked a year ago, ranked by popularity, and whether it has bought them since.
WITH known AS (
    SELECT DISTINCT account_id, product_id
    FROM contract_orders
    WHERE account_id IS NOT NULL AND contract_date < DATE '2024-08-08'
), lacking AS (
    SELECT account_id, dim_products.product_id FROM known, dim_products WHERE intro_date < DATE '2024-08-08'
    EXCEPT
    FROM known
), popularity AS (
    SELECT product_id, count(*) AS buyers FROM known GROUP BY product_id
)
SELECT account_id, product_id,
    row_number() OVER (PARTITION BY account_id ORDER BY buyers DESC NULLS LAST, product_id) AS popularity_rank,
    EXISTS (FROM contract_orders WHERE account_id = lacking.account_id AND product_id = lacking.product_id) AS bought
FROM lacking LEFT JOIN popularity USING (product_id)
