-- The Kaplan-Meier curve of each product's spans of coverage.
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
), lives AS (
    SELECT product_id, (least(span_end, DATE '2025-08-08') - span_start)::INTEGER AS days,
        span_end < DATE '2025-08-08' AS has_lapsed
    FROM spans
    WHERE span_start < DATE '2025-08-08'
), lapses AS (
    SELECT product_id, days AS duration_days, count(*) AS lapsed FROM lives WHERE has_lapsed GROUP BY ALL
), risks AS (
    SELECT *, (SELECT count(*) FROM lives WHERE product_id = lapses.product_id AND days >= duration_days) AS at_risk
    FROM lapses
)
SELECT product_id, duration_days, at_risk, lapsed,
    product(1 - lapsed / at_risk) OVER (PARTITION BY product_id ORDER BY duration_days) AS survival
FROM risks
