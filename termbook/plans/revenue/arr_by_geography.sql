-- Revenue and accounts rolled up from countries over subregions and regions to the company.
WITH counting AS (
    SELECT contract_orders.*, last_day(first_day) AS month_end
    FROM contract_orders, generate_series(date_trunc('month', start_date), end_date, INTERVAL 1 MONTH) AS _(first_day)
    WHERE last_day(first_day) < end_date
), totals AS (
    SELECT month_end, region_id, subregion_id, country.country_id,
        ['country', 'subregion', 'region', 'total'][
            1 + bit_count(grouping(region_id, subregion_id, country.country_id))
        ] AS geo_level,
        any_value(country_name) AS country_name,
        coalesce(sum(contract_amount), 0) / 12 AS monthly_arr,
        count(DISTINCT account_id) AS accounts
    FROM counting
    LEFT JOIN dim_customers AS customer ON customer_id = account_id
    LEFT JOIN dim_country AS country ON country.country_id = customer.country_id
    GROUP BY month_end, ROLLUP (region_id, subregion_id, country.country_id)
)
SELECT month_end, geo_level, region_id, subregion_id, country_id,
    if(geo_level = 'country', country_name, entry_name) AS geo_name, monthly_arr, accounts
FROM totals
LEFT JOIN dim_names ON list_name = geo_level AND entry_id = if(geo_level = 'region', region_id, subregion_id)
