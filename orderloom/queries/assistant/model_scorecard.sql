-- uses: call_ledger
SELECT backend, model_name, count(*) AS calls,
    count(*) FILTER (status = 'no_reply') AS no_reply_calls,
    count(*) FILTER (status = 'query_failed') AS query_failed_calls,
    100 * count(*) FILTER (status = 'answered') / count(*) AS answered_pct,
    list(latency_ms ORDER BY latency_ms)[(50 * count(latency_ms) + 99) // 100] AS p50_latency_ms,
    list(latency_ms ORDER BY latency_ms)[(95 * count(latency_ms) + 99) // 100] AS p95_latency_ms,
    sum(cost_usd) / nullif(count(*) FILTER (status = 'answered'), 0) AS usd_per_answer
FROM call_ledger GROUP BY backend, model_name
