-- uses: parse_model_responses, extract_sql
SELECT *,
    CASE WHEN reply IS NULL THEN 'no_reply' WHEN query_error IS NULL THEN 'answered' ELSE 'query_failed' END AS status,
    tokens_in + tokens_out AS tokens_total,
    (tokens_in * 0.1::DOUBLE + tokens_out * 0.4::DOUBLE) / 1e6 AS cost_usd,
    lower(trim(question, ' ')) AS question_key
FROM (SELECT DISTINCT * FROM model_calls) JOIN parse_model_responses USING (call_id) JOIN extract_sql USING (call_id)
