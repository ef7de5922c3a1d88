-- The last well-formed record of each price tier.
WITH lines AS (
    SELECT file_name, line_no,
        if(line_no = min(line_no) OVER (PARTITION BY file_name) AND line[1] = chr(65279), line[2:], line) AS text
    FROM csv_lines
    WHERE file_name = 'dim_pricing.csv'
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
    SELECT try_cast(fields[1] AS BIGINT) AS prod_id, try_strptime(fields[2], '%m/%d/%Y')::DATE AS eff_date,
        try_cast(fields[3] AS INTEGER) AS min_qty, try_cast(fields[4] AS INTEGER) AS max_qty,
        try_cast(fields[5] AS DECIMAL(18, 2)) AS unit_price, line_no
    FROM records
    WHERE len(fields) = 5
        AND regexp_full_match(fields[1], '[0-9]{1,18}')
        AND regexp_full_match(fields[2], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
        AND regexp_full_match(fields[3], '[0-9]{1,9}')
        AND regexp_full_match(fields[4], '[0-9]{1,9}')
        AND regexp_full_match(fields[5], '[0-9]{1,16}([.][0-9]{1,2})?')
)
FROM typed
WHERE year(eff_date) >= 1
QUALIFY line_no = max(line_no) OVER (PARTITION BY prod_id, eff_date, min_qty)
