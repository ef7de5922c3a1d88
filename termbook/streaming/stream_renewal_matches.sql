-- Each contract paired with all contracts of its subscription that end on its start date.
WITH terms AS (
    SELECT DISTINCT * FROM contract_orders WHERE account_id IS NOT NULL AND start_date < end_date
)
SELECT term.contract_id, min(previous.contract_id) AS previous_contract_id, count(*) AS previous_orders,
    sum(previous.quantity)::BIGINT AS previous_quantity, term.quantity - previous_quantity AS quantity_change
FROM terms AS term
JOIN terms AS previous
    ON previous.account_id = term.account_id AND previous.product_id = term.product_id
    AND previous.end_date = term.start_date
GROUP BY term.contract_id, term.quantity
