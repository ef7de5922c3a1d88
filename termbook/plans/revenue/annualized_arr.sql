-- Booked amounts next to the same amounts scaled to a term of one year.
WITH counting AS (
    SELECT contract_orders.*, last_day(first_day) AS month_end
    FROM contract_orders, generate_series(date_trunc('month', start_date), end_date, INTERVAL 1 MONTH) AS _(first_day)
    WHERE last_day(first_day) < end_date AND contract_amount IS NOT NULL
)
SELECT product_id, month_end, count(*) AS order_rows, sum(contract_amount) AS booked_amount,
    fsum(contract_amount::DOUBLE * if(end_date = start_date + INTERVAL 1 YEAR, 1, 365 / (end_date - start_date)))
        AS annual_rate
FROM counting
GROUP BY ALL
