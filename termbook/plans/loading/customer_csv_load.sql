-- Every record of the customer file, typed and judged.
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
)
SELECT line_no, ids[1] AS customer_id, fields[2] AS customer_name, ids[3] AS country_id, ids[4] AS cust_type_id,
    CASE
        WHEN len(fields) > 4 THEN 'too_many_fields'
        WHEN ids[1] IS NULL THEN 'bad_customer_id'
        WHEN ids[3] IS NULL AND fields[3] IS NOT NULL THEN 'bad_country_id'
        WHEN ids[4] IS NULL AND fields[4] IS NOT NULL THEN 'bad_cust_type_id'
    END AS reject_reason
FROM typed
