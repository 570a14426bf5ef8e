WITH documents AS (
    SELECT DISTINCT call_id, backend,
        CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS document
    FROM model_calls
), picked AS (
    SELECT call_id,
        CASE
            WHEN document IS NULL THEN NULL
            WHEN backend = 'lmstudio' THEN document ->> '$.choices[0].message.content'
            WHEN backend = 'ollama' THEN coalesce(document ->> '$.response', '')
        END AS reply,
        CASE backend
            WHEN 'lmstudio' THEN document -> '$.usage.prompt_tokens'
            WHEN 'ollama' THEN document -> '$.prompt_eval_count'
        END::VARCHAR AS count_in,
        CASE backend
            WHEN 'lmstudio' THEN document -> '$.usage.completion_tokens'
            WHEN 'ollama' THEN document -> '$.eval_count'
        END::VARCHAR AS count_out
    FROM documents
)
SELECT call_id, reply,
    coalesce(try_cast(regexp_extract(count_in, '^-?[0-9]+$') AS BIGINT), 0) AS tokens_in,
    coalesce(try_cast(regexp_extract(count_out, '^-?[0-9]+$') AS BIGINT), 0) AS tokens_out
FROM picked
