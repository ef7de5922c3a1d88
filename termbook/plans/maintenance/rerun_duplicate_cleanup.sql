-- Every row but the first of those that say the same.
WITH removed AS (
    SELECT *, min(contract_id) OVER alike AS kept_contract_id
    FROM contract_orders
    WINDOW alike AS (
        PARTITION BY account_id, contract_date, contract_amount, product_id, quantity, start_date, end_date
        ORDER BY contract_id
    )
    QUALIFY row_number() OVER alike > 1
)
SELECT contract_id, kept_contract_id, count(*) AS removed_rows, sum(contract_amount) AS removed_amount
FROM removed
GROUP BY ALL
