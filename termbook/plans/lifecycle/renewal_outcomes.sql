-- Each expired position next to the orders that start on its end date.
WITH terms AS (
    SELECT * FROM contract_orders WHERE account_id IS NOT NULL AND start_date < end_date
), ending AS (
    SELECT account_id, product_id, end_date, sum(quantity)::BIGINT AS seats FROM terms GROUP BY ALL
), starting AS (
    SELECT account_id, product_id, start_date AS end_date, sum(quantity)::BIGINT AS renewed_seats,
        min(contract_date) AS renewed_on
    FROM terms
    GROUP BY ALL
), positions AS (
    FROM ending LEFT JOIN starting USING (account_id, product_id, end_date)
)
SELECT account_id, product_id, end_date, seats AS active_quantity, renewed_seats AS renewed_quantity,
    (end_date - renewed_on + 1)::INTEGER AS days_to_expiry,
    CASE
        WHEN renewed_on IS NULL THEN 'lapsed'
        ELSE coalesce(['downsell', 'flat', 'upsell'][2 + sign(renewed_seats - seats)], 'unknown')
    END AS outcome
FROM positions
WHERE end_date < DATE '2025-08-08'
