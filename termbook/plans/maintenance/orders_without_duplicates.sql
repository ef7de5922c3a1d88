-- One row, with the lowest id, of all orders that say the same.
SELECT * REPLACE (min(contract_id) AS contract_id) FROM contract_orders GROUP BY ALL
