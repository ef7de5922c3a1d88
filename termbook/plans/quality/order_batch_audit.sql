-- The size, flaws and status of the batch of every calendar day.
WITH contracts AS (
    SELECT contract_id, contract_date, contract_amount, count(*) AS copies,
        max(contract_date) OVER (ORDER BY contract_id) > contract_date AS is_late
    FROM contract_orders
    GROUP BY contract_id, contract_date, contract_amount
), calendar AS (
    SELECT unnest(generate_series(min(contract_date), max(contract_date), INTERVAL 1 DAY))::DATE AS run_date
    FROM contract_orders
)
SELECT run_date, coalesce(sum(copies), 0)::BIGINT AS order_rows, count(contract_id) AS order_count,
    count(contract_id) FILTER (contract_amount IS NULL) AS unpriced_orders,
    count(*) FILTER (is_late) AS late_orders,
    CASE
        WHEN count(contract_id) = 0 THEN 'missing'
        WHEN run_date > (SELECT max(last_gen_date) FROM run_marker) THEN 'unconfirmed'
        ELSE 'done'
    END AS batch_status
FROM calendar LEFT JOIN contracts ON contract_date = run_date
GROUP BY run_date
