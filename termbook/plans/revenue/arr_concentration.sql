-- All paying accounts of the last closed month, largest first.
WITH paying AS (
    SELECT account_id, sum(contract_amount) AS amount
    FROM contract_orders
    WHERE account_id IS NOT NULL AND start_date <= DATE '2025-07-31' AND DATE '2025-07-31' < end_date
    GROUP BY account_id
    HAVING amount > 0
)
SELECT account_id, amount / 12 AS monthly_arr, row_number() OVER largest_first AS arr_rank,
    amount / sum(amount) OVER () AS arr_share,
    sum(amount) OVER largest_first / sum(amount) OVER () AS cumulative_share
FROM paying
WINDOW largest_first AS (ORDER BY amount DESC, account_id)
