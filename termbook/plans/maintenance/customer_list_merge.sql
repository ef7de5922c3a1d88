-- The last accepted record of each customer in the file, and the stored customers that it lacks.
WITH lines AS (
    SELECT file_name, line_no,
        if(line_no = min(line_no) OVER (PARTITION BY file_name) AND line[1] = chr(65279), line[2:], line) AS text
    FROM csv_lines
    WHERE file_name = 'dim_customers_v2.csv'
), split AS (
    SELECT file_name, line_no, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header, [
        if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM lines
    WHERE trim(text, ' ') <> ''
), records AS (
    SELECT line_no, [nullif(trim(field, ' '), '') FOR field IN fields] AS fields FROM split WHERE NOT is_header
), typed AS (
    SELECT *, [if(regexp_full_match(field, '-?[0-9]{1,18}'), field, NULL)::BIGINT FOR field IN fields] AS ids
    FROM records
), incoming AS (
    SELECT ids[1] AS customer_id, fields[2] AS customer_name, ids[3] AS country_id, ids[4] AS cust_type_id
    FROM typed
    WHERE len(fields) <= 4 AND ids[1] IS NOT NULL
        AND (ids[3] IS NOT NULL OR fields[3] IS NULL) AND (ids[4] IS NOT NULL OR fields[4] IS NULL)
    QUALIFY line_no = max(line_no) OVER (PARTITION BY ids[1])
)
SELECT *, 'unchanged' AS merge_action FROM (FROM incoming INTERSECT FROM dim_customers)
UNION ALL
SELECT *, if(customer_id IN (SELECT customer_id FROM dim_customers), 'updated', 'inserted')
FROM (FROM incoming EXCEPT FROM dim_customers)
UNION ALL
SELECT *, 'absent' FROM dim_customers ANTI JOIN incoming USING (customer_id)
