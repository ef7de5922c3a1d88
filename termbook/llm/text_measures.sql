-- The measures of line cleaning that don't depend on its line rules.
WITH parts AS (
    SELECT row_number() OVER () AS place, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        list_filter(string_split(coalesce(text, ''), chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT place, start, word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS content
    FROM (SELECT place, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM parts)
    WINDOW in_text AS (PARTITION BY place ORDER BY start)
), repeated AS (
    SELECT place, start FROM windows WHERE content IS NOT NULL QUALIFY count(*) OVER (PARTITION BY place, content) > 1
), covered AS (
    SELECT place, count(DISTINCT start + step) AS words FROM repeated, range(3) AS steps(step) GROUP BY place
)
SELECT doc_id, len(parts.words) AS n_words, coalesce(length(array_to_string(parts.words, '')), 0) AS word_chars,
    n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered.words, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM parts LEFT JOIN covered USING (place)
