-- The days that lapses have spent in each band, and how many of them ended there with a return.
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
), followed AS (
    SELECT span_end, lead(span_start) OVER (PARTITION BY account_id, product_id ORDER BY span_start) AS next_start
    FROM spans
), lapses AS (
    SELECT least(next_start, DATE '2025-08-08') - span_end AS days, next_start <= DATE '2025-08-08' AS won_back
    FROM followed
    WHERE span_end < DATE '2025-08-08'
), lapse_days AS (
    SELECT *, unnest(generate_series(1, days)) AS day FROM lapses
)
SELECT min_days, max_days, count(day) AS exposure_days, count(*) FILTER (won_back AND day = days) AS win_backs,
    10000 * win_backs / nullif(exposure_days, 0) AS fitted_recap_prob
FROM recap_bands LEFT JOIN lapse_days ON day BETWEEN min_days AND max_days
GROUP BY min_days, max_days
