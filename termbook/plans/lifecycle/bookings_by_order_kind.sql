-- Monthly and year-to-date bookings per product and kind of order.
WITH terms AS (
    SELECT DISTINCT * FROM contract_orders WHERE account_id IS NOT NULL AND start_date < end_date
), kinds AS (
    SELECT term.contract_id, CASE
        WHEN bool_or(earlier.end_date = term.start_date) THEN 'renewal'
        WHEN bool_or(earlier.end_date = term.end_date) THEN 'addon'
        WHEN bool_and(earlier.end_date < term.start_date) THEN 'recapture'
        WHEN count(earlier.contract_id) > 0 THEN 'overlap'
        WHEN term.start_date > min(term.start_date) OVER (PARTITION BY term.account_id) THEN 'cross_sell'
        ELSE 'new_logo'
    END AS kind
    FROM terms AS term
    LEFT JOIN terms AS earlier
        ON earlier.account_id = term.account_id AND earlier.product_id = term.product_id
        AND earlier.start_date < term.start_date
    GROUP BY term.contract_id, term.account_id, term.start_date
), months AS (
    SELECT date_trunc('month', contract_date)::DATE AS booking_month, product_id,
        coalesce(kind, 'unclassified') AS order_kind, count(*) AS order_count, count(DISTINCT account_id) AS accounts,
        coalesce(sum(quantity), 0)::BIGINT AS seats, coalesce(sum(contract_amount), 0) AS amount
    FROM (SELECT DISTINCT * FROM contract_orders) LEFT JOIN kinds USING (contract_id)
    GROUP BY ALL
)
SELECT *, sum(amount) OVER year_so_far AS amount_ytd
FROM months
WINDOW year_so_far AS (PARTITION BY product_id, order_kind, year(booking_month) ORDER BY booking_month)
