-- The share of renewals on each of the last 60 days of a term.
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
), counted AS (
    SELECT day::INTEGER AS day_count, count(end_date) AS renewals
    FROM generate_series(1, 60) AS _(day)
    LEFT JOIN positions ON end_date - renewed_on + 1 = day AND end_date < DATE '2025-08-08'
    GROUP BY day
)
SELECT *, 100 * renewals / nullif(sum(renewals) OVER (), 0) AS prob,
    100 * sum(renewals) OVER (ORDER BY day_count DESC) / nullif(sum(renewals) OVER (), 0) AS running_total
FROM counted
