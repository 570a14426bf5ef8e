-- uses: call_ledger
SELECT question_key, model_name, count(*) AS calls, count(*) FILTER (status <> 'answered') AS failures,
    count(DISTINCT sql_text) FILTER (status = 'answered') AS distinct_sql, failures = 0 AS never_fails
FROM call_ledger WHERE question IS NOT NULL GROUP BY question_key, model_name HAVING count(*) >= 5
