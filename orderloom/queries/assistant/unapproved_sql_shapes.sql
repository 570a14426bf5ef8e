-- uses: call_ledger, screen_generated_sql
WITH tokenised AS (
    SELECT text, [
        if(regexp_matches(token, '^\w'), lower(token), token)
        FOR token IN regexp_extract_all(text, '(?:''[^'']*'')+|\d+(?:\.\d+)?|\w+|[^ \t-\r]')
    ] AS tokens
    FROM (SELECT sql_text AS text FROM call_ledger UNION SELECT sql_template FROM approved_queries)
), shaped AS (
    SELECT *, [if(regexp_matches(token, '(?s)^(\d|''.)'), '?', token) FOR token IN tokens] AS blanked FROM tokenised
), fitting AS (
    SELECT s.text FROM shaped s JOIN shaped t USING (blanked) JOIN approved_queries ON sql_template = t.text
    WHERE list_bool_and([if(pair[2] = '?', pair[1] <> '?', pair[1] = pair[2]) FOR pair IN list_zip(s.tokens, t.tokens)])
)
SELECT array_to_string(blanked, ' ') AS shape, count(*) AS calls, count(*) FILTER (NOT passes) AS refused_calls,
    count(DISTINCT user_id) AS users, sum(l.cost_usd) AS cost_usd, arg_min(sql_text, call_id) AS example_sql,
    rank() OVER (ORDER BY round(sum(l.cost_usd), 7) DESC) AS queue_rank
FROM call_ledger l JOIN screen_generated_sql USING (sql_text) JOIN shaped ON text = sql_text
WHERE sql_text <> '' AND sql_text NOT IN (FROM fitting)
GROUP BY 1
