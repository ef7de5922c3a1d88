-- Null and dangling ids of the nine columns that point to another table.
WITH pointers(source_column, id, is_found) AS (
    SELECT 'contract_orders.account_id', account_id, account_id IN (
        SELECT customer_id FROM dim_customers
    ) FROM contract_orders
    UNION ALL
    SELECT 'contract_orders.product_id', product_id, product_id IN (
        SELECT product_id FROM dim_products
    ) FROM contract_orders
    UNION ALL
    SELECT 'dim_pricing.prod_id', prod_id, prod_id IN (
        SELECT product_id FROM dim_products
    ) FROM dim_pricing
    UNION ALL
    SELECT 'dim_customers.country_id', country_id, country_id IN (
        SELECT country_id FROM dim_country
    ) FROM dim_customers
    UNION ALL
    SELECT 'dim_customers.cust_type_id', cust_type_id, cust_type_id IN (
        SELECT entry_id FROM dim_names WHERE list_name = 'cust_type'
    ) FROM dim_customers
    UNION ALL
    SELECT 'dim_products.ptype_id', ptype_id, ptype_id IN (
        SELECT entry_id FROM dim_names WHERE list_name = 'ptype'
    ) FROM dim_products
    UNION ALL
    SELECT 'dim_products.pfamily_id', pfamily_id, pfamily_id IN (
        SELECT entry_id FROM dim_names WHERE list_name = 'pfamily'
    ) FROM dim_products
    UNION ALL
    SELECT 'dim_country.region_id', region_id, region_id IN (
        SELECT entry_id FROM dim_names WHERE list_name = 'region'
    ) FROM dim_country
    UNION ALL
    SELECT 'dim_country.subregion_id', subregion_id, subregion_id IN (
        SELECT entry_id FROM dim_names WHERE list_name = 'subregion'
    ) FROM dim_country
), checked AS (
    SELECT unnest([
        'contract_orders.account_id', 'contract_orders.product_id', 'dim_pricing.prod_id',
        'dim_customers.country_id', 'dim_customers.cust_type_id', 'dim_products.ptype_id',
        'dim_products.pfamily_id', 'dim_country.region_id', 'dim_country.subregion_id'
    ]) AS source_column
)
SELECT checked.source_column, count(pointers.source_column) AS total_rows,
    count(pointers.source_column) - count(id) AS null_rows,
    count(id) FILTER (NOT is_found) AS orphan_rows,
    count(DISTINCT id) FILTER (NOT is_found) AS orphan_ids
FROM checked LEFT JOIN pointers ON pointers.source_column = checked.source_column
GROUP BY ALL
