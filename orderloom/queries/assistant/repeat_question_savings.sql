-- uses: call_ledger
SELECT question_key, count(*) AS calls, count(*) FILTER (is_repeat) AS repeat_calls, count(DISTINCT user_id) AS users,
    sum(usd) AS cost_usd, coalesce(sum(usd) FILTER (is_repeat), 0) AS repeat_usd
FROM (
    SELECT question_key, user_id, cost_usd AS usd, bool_or(status = 'answered') OVER (
        PARTITION BY question_key, ts::DATE ORDER BY ts, call_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS is_repeat
    FROM call_ledger WHERE question IS NOT NULL
)
GROUP BY question_key
