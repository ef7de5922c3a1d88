-- The sizes of first orders and of changes at renewal, per product type.
WITH terms AS (
    SELECT DISTINCT * FROM contract_orders WHERE account_id IS NOT NULL AND start_date < end_date
), ending AS (
    SELECT account_id, product_id, end_date, sum(quantity)::BIGINT AS seats FROM terms GROUP BY ALL
), starting AS (
    SELECT account_id, product_id, start_date AS end_date, sum(quantity)::BIGINT AS renewed_seats,
        min(contract_date) AS renewed_on
    FROM terms
    GROUP BY ALL
), positions AS (
    FROM ending LEFT JOIN starting USING (account_id, product_id, end_date)
), observed AS (
    SELECT 'new' AS curve, product_id, quantity
    FROM terms
    QUALIFY row_number() OVER (PARTITION BY account_id, product_id ORDER BY start_date, contract_id) = 1
    UNION ALL
    SELECT if(renewed_seats > seats, 'renewal_up', 'renewal_down'), product_id, abs(renewed_seats - seats)
    FROM positions
), counted AS (
    SELECT curve, ptype_id, quantity, count(*) AS observations
    FROM observed JOIN dim_products USING (product_id)
    WHERE quantity > 0 AND ptype_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, 100 * observations / sum(observations) OVER whole AS prob,
    100 * sum(observations) OVER (whole ORDER BY quantity) / sum(observations) OVER whole AS running_total
FROM counted
WINDOW whole AS (PARTITION BY curve, ptype_id)
