-- Which files make a table, and with how many rows.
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
        any_value([upper(trim(regexp_replace(field, '["'']', '', 'g'), ' ')) FOR field IN fields]) FILTER (is_header)
            AS names
    FROM split
    GROUP BY file_name
), loadable AS (
    FROM files WHERE most_fields = len(names) AND list_unique(names) = len(names) AND NOT list_contains(names, '')
)
SELECT file_name, upper(file_name[:-5]) AS table_name, records IS NOT NULL AS loaded, coalesce(records, 0) AS row_count
FROM (SELECT DISTINCT file_name FROM lines) LEFT JOIN loadable USING (file_name)
