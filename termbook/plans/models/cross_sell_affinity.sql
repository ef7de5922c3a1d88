-- Every pair of products within every account, counted.
WITH owned AS (
    SELECT account_id, product_id, min(contract_date) AS bought_on, count(*) OVER (PARTITION BY product_id) AS owners
    FROM contract_orders
    WHERE account_id IS NOT NULL
    GROUP BY account_id, product_id
)
SELECT one.product_id, other.product_id AS other_product_id, count(*) AS accounts,
    count(*) FILTER (other.bought_on > one.bought_on) AS bought_later,
    count(*) / one.owners AS confidence,
    count(*) / one.owners * (SELECT count(DISTINCT account_id) FROM owned) / other.owners AS lift
FROM owned AS one JOIN owned AS other ON other.account_id = one.account_id AND other.product_id <> one.product_id
GROUP BY one.product_id, other.product_id, one.owners, other.owners
