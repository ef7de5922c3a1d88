-- Every month from the first start to the first month that begins on or after the last end.
WITH extremes AS (
    SELECT date_trunc('month', min(start_date)) AS first_month, max(end_date) AS last_end FROM contract_orders
)
SELECT last_day(first_day) AS month_end
FROM extremes, generate_series(first_month, greatest(first_month, last_end + 31), INTERVAL 1 MONTH) AS _(first_day)
WHERE first_day = first_month OR first_day - INTERVAL 1 MONTH < last_end
