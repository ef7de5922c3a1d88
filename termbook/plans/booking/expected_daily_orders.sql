-- Mean and standard deviation of the number of orders that each branch's candidates will place.
WITH expiring AS (
    SELECT account_id, product_id, end_date, sum(quantity)::BIGINT AS seats,
        (end_date - DATE '2025-08-08' + 1)::INTEGER AS days_left
    FROM contract_orders AS term
    WHERE end_date - DATE '2025-08-08' BETWEEN 0 AND 59 AND NOT EXISTS (
        FROM contract_orders
        WHERE account_id = term.account_id AND product_id = term.product_id AND start_date = term.end_date
    )
    GROUP BY account_id, product_id, end_date
), running AS (
    SELECT account_id, product_id, end_date, sum(quantity)::BIGINT AS active_quantity
    FROM contract_orders AS term
    WHERE start_date < DATE '2025-08-08' AND DATE '2025-08-08' < end_date AND NOT EXISTS (
        FROM contract_orders
        WHERE account_id = term.account_id AND product_id = term.product_id AND start_date >= DATE '2025-08-08'
    )
    GROUP BY ALL
), lapsed AS (
    SELECT account_id, product_id, max(end_date) AS last_end, (DATE '2025-08-08' - max(end_date))::INTEGER AS days
    FROM contract_orders
    GROUP BY account_id, product_id
    HAVING days > 0
), percentages(product_id, branch, percentage) AS (
    SELECT product_id, 'renewal',
        prob * CASE WHEN seats <= 10 THEN 0.99 WHEN seats > 25 THEN 0.9995 ELSE 0.99 + 0.0095 * (seats - 9) / 15 END
    FROM expiring LEFT JOIN day_curves ON curve = 'renewal' AND day_count = days_left
    UNION ALL
    SELECT product_id, 'addon', 0.05 FROM running
    UNION ALL
    SELECT product_id, 'recapture', recap_prob * 0.01
    FROM lapsed LEFT JOIN recap_bands ON days BETWEEN min_days AND max_days
), chances AS (
    SELECT product_id, branch, least(greatest(coalesce(percentage, 0), 0), 100) / 100 AS p FROM percentages
)
SELECT product_id, branch, count(*) AS candidates, fsum(p) AS expected_orders, sqrt(fsum(p * (1 - p))) AS std_dev
FROM chances
GROUP BY ALL
