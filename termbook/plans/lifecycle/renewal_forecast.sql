-- Each open position's chance to renew on one of its remaining days, summed per month of expiry.
WITH open AS (
    SELECT account_id, product_id, end_date,
        coalesce(sum(quantity), 0) AS seats, coalesce(sum(contract_amount), 0) AS amount
    FROM contract_orders AS term
    WHERE account_id IS NOT NULL AND end_date >= DATE '2025-08-08' AND NOT EXISTS (
        FROM contract_orders
        WHERE account_id = term.account_id AND product_id = term.product_id AND start_date = term.end_date
    )
    GROUP BY ALL
), sized AS (
    SELECT *, CASE WHEN seats <= 10 THEN 0.99 WHEN seats > 25 THEN 0.9995 ELSE 0.99 + 0.0095 * (seats - 9) / 15 END
        AS factor
    FROM open
), chances AS (
    SELECT account_id, product_id, end_date, amount, 1 - coalesce(product(1 - factor * prob / 100), 1) AS chance
    FROM sized LEFT JOIN day_curves ON curve = 'renewal' AND day_count BETWEEN 1 AND end_date - DATE '2025-08-08' + 1
    GROUP BY ALL
)
SELECT product_id, date_trunc('month', end_date)::DATE AS expiry_month, count(*) AS positions,
    sum(amount) AS expiring_amount, fsum(chance) AS expected_renewals, fsum(chance * amount) AS expected_amount
FROM chances
GROUP BY ALL
