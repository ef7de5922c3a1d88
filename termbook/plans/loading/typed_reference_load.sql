-- The type and the number of nulls of every column of every well-formed file.
WITH lines AS (
    SELECT file_name, line_no,
        if(line_no = min(line_no) OVER (PARTITION BY file_name) AND line[1] = chr(65279), line[2:], line) AS text
    FROM csv_lines
    WHERE ends_with(file_name, '.csv')
), split AS (
    SELECT file_name, line_no, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header, [
        if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM lines
    WHERE trim(text, ' ') <> ''
), files AS (
    SELECT file_name, count(*) - 1 AS records, max(len(fields)) AS most_fields,
        any_value([lower(trim(regexp_replace(field, '["'']', '', 'g'), ' ')) FOR field IN fields]) FILTER (is_header)
            AS names
    FROM split
    GROUP BY file_name
), loadable AS (
    FROM files WHERE most_fields = len(names) AND list_unique(names) = len(names) AND NOT list_contains(names, '')
), cells AS (
    SELECT file_name, column_no::INTEGER AS column_no, names[column_no] AS column_name, records,
        if(is_header, NULL, nullif(trim(fields[column_no], ' '), '')) AS cell,
        (file_name, names[column_no]) IN (('dim_products.csv', 'intro_date'), ('dim_pricing.csv', 'eff_date'))
            AS is_date
    FROM loadable JOIN split USING (file_name), generate_series(1, len(names)) AS _(column_no)
)
SELECT file_name, column_no, column_name,
    CASE
        WHEN is_date THEN 'date'
        WHEN bool_and(regexp_full_match(cell, '-?[0-9]{1,18}')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, '-?[0-9]+([.][0-9]+)?')) THEN 'double'
        ELSE 'string'
    END AS column_type,
    records - count(cell) FILTER (
        NOT is_date
        OR regexp_full_match(cell, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND year(try_strptime(cell, '%m/%d/%Y')) >= 1
    ) AS null_count
FROM cells
GROUP BY file_name, column_no, column_name, records, is_date
