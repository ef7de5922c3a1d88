-- How many expired positions renewed, grew and shrank.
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
SELECT product_id, date_trunc('quarter', end_date)::DATE AS expiry_quarter,
    CASE WHEN seats <= 10 THEN 'small' WHEN seats > 25 THEN 'large' ELSE 'medium' END AS size_band,
    count(*) AS positions, count(renewed_on) AS renewed, count(renewed_on) / count(*) AS renewal_rate,
    count(*) FILTER (renewed_seats > seats) AS upsells, count(*) FILTER (renewed_seats < seats) AS downsells
FROM positions
WHERE end_date < DATE '2025-08-08' AND seats > 0
GROUP BY ALL
