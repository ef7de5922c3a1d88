-- Positions that end within 60 days and that no order continues, with today's chance in percent.
WITH expiring AS (
    SELECT account_id, product_id, end_date, sum(quantity)::BIGINT AS seats,
        (end_date - DATE '2025-08-08' + 1)::INTEGER AS days_left
    FROM contract_orders AS term
    WHERE end_date - DATE '2025-08-08' BETWEEN 0 AND 59 AND NOT EXISTS (
        FROM contract_orders
        WHERE account_id = term.account_id AND product_id = term.product_id AND start_date = term.end_date
    )
    GROUP BY account_id, product_id, end_date
)
SELECT account_id, product_id, end_date, seats AS active_quantity, days_left AS days_to_expiry,
    prob AS renewal_prob_curved,
    prob * CASE WHEN seats <= 10 THEN 0.99 WHEN seats > 25 THEN 0.9995 ELSE 0.99 + 0.0095 * (seats - 9) / 15 END
        AS act_renewal_prob
FROM expiring LEFT JOIN day_curves ON curve = 'renewal' AND day_count = days_left
