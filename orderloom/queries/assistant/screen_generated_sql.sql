-- uses: extract_sql
SELECT sql_text, calls,
    coalesce(words[1] IN ('select', 'with'), false) AS starts_as_query,
    contains(code, ';') AS several_statements,
    list_has_any(words, ['insert', 'update', 'delete', 'merge', 'drop', 'create', 'alter', 'truncate', 'copy'])
        AS has_write_word,
    list_contains(words, 'orders_clean') AS names_model,
    starts_as_query AND names_model AND NOT several_statements AND NOT has_write_word AS passes
FROM (
    SELECT *, regexp_replace(sql_text, '''[^'']*''', ' ', 'g') AS code,
        [lower(word) FOR word IN regexp_extract_all(code, '[A-Za-z0-9_]+')] AS words
    FROM (SELECT sql_text, count(*) AS calls FROM extract_sql WHERE sql_text IS NOT NULL GROUP BY sql_text)
)
