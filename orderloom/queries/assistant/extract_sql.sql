-- uses: parse_model_responses
SELECT call_id, regexp_replace(rtrim(regexp_replace(statement, margins, '', 'g'), ';'), margins, '', 'g') AS sql_text
FROM (
    SELECT call_id, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$' AS margins,
        regexp_replace(reply, '<think>.*?</think>', '', 'gs') AS answer,
        string_split(answer, '```') AS pieces,
        if(len(pieces) > 2, regexp_replace(pieces[2], '^sql', '', 'i'), answer) AS code,
        coalesce(
            nullif(regexp_extract(code, '(?:^|[^\pL\pN_])((?:with|select)(?:$|[^\pL\pN_].*))', 1, 'is'), ''), code
        ) AS statement
    FROM parse_model_responses
)
