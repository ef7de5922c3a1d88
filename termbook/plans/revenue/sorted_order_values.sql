-- All known amounts of each product and booking year, in rising order.
SELECT product_id, year(contract_date) AS booking_year, list_sort(list(contract_amount)) AS amounts
FROM contract_orders
WHERE contract_amount IS NOT NULL
GROUP BY ALL
