-- From each root position down through its renewals, one generation at a time.
WITH RECURSIVE terms AS (
    SELECT * FROM contract_orders WHERE account_id IS NOT NULL AND start_date < end_date
), positions AS (
    SELECT account_id, product_id, end_date, min(start_date) AS term_start, coalesce(sum(contract_amount), 0) AS amount
    FROM terms
    GROUP BY ALL
), chains AS (
    SELECT * EXCLUDE (amount), 0 AS renewals, term_start AS chain_start, amount AS chain_amount
    FROM positions AS root
    WHERE NOT EXISTS (
        FROM positions
        WHERE account_id = root.account_id AND product_id = root.product_id AND end_date = root.term_start
    )
    UNION ALL
    SELECT child.* EXCLUDE (amount), renewals + 1, chain_start, chain_amount + amount
    FROM chains AS parent
    JOIN positions AS child
        ON child.account_id = parent.account_id AND child.product_id = parent.product_id
        AND child.term_start = parent.end_date
)
FROM chains
