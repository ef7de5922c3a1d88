-- Each month's sparse opening against the closing before it, with the two reasons why they differ.
WITH counting AS (
    SELECT contract_orders.*, last_day(first_day) AS month_end
    FROM contract_orders, generate_series(date_trunc('month', start_date), end_date, INTERVAL 1 MONTH) AS _(first_day)
    WHERE last_day(first_day) < end_date
), present AS (
    SELECT account_id, product_id, month_end, coalesce(sum(contract_amount), 0) AS amount FROM counting GROUP BY ALL
), neighbours AS (
    SELECT *, lag(amount, 1, 0) OVER life AS last_amount,
        lag(last_day(month_end + 1)) OVER life IS DISTINCT FROM month_end AS was_absent,
        lead(month_end) OVER life IS DISTINCT FROM last_day(month_end + 1) AS will_be_absent
    FROM present
    WINDOW life AS (PARTITION BY account_id, product_id ORDER BY month_end)
), openings AS (
    SELECT month_end, sum(last_amount) AS opened, sum(if(was_absent, last_amount, 0)) AS stale
    FROM neighbours
    GROUP BY 1
), closings AS (
    SELECT last_day(month_end + 1) AS month_end, sum(amount) AS closed, sum(if(will_be_absent, amount, 0)) AS dropped
    FROM neighbours
    GROUP BY 1
)
SELECT month_end, opened / 12 AS bop_total, coalesce(closed, 0) / 12 AS previous_eop_total,
    coalesce(dropped, 0) / 12 AS dropped_value, stale / 12 AS stale_value, opened = coalesce(closed, 0) AS balanced
FROM openings LEFT JOIN closings USING (month_end)
