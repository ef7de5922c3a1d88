-- A span opens with each start that no earlier term of the subscription reaches.
WITH terms AS (
    SELECT * FROM contract_orders WHERE account_id IS NOT NULL AND start_date < end_date
), openings AS (
    SELECT DISTINCT account_id, product_id, start_date
    FROM terms AS term
    WHERE NOT EXISTS (
        FROM terms
        WHERE account_id = term.account_id AND product_id = term.product_id
            AND start_date < term.start_date AND term.start_date <= end_date
    )
), spans AS (
    SELECT account_id, product_id, openings.start_date AS span_start, max(end_date) AS span_end,
        count(DISTINCT contract_id) AS order_count
    FROM terms ASOF JOIN openings USING (account_id, product_id, start_date)
    GROUP BY ALL
)
SELECT account_id, product_id, span_start, span_end, (row_number() OVER life)::INTEGER AS span_no, order_count,
    (span_start - lag(span_end) OVER life)::INTEGER AS gap_days
FROM spans
WINDOW life AS (PARTITION BY account_id, product_id ORDER BY span_start)
