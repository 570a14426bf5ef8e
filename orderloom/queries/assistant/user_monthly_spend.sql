-- uses: call_ledger
WITH months AS (
    SELECT user_id, strftime(ts, '%Y-%m') AS call_month, count(*) AS calls, sum(tokens_total)::BIGINT AS tokens_total,
        sum(cost_usd) AS cost_usd, count(DISTINCT ts::DATE)::INTEGER AS active_days,
        count(DISTINCT ts::DATE) FILTER (calls_that_day > 5)::INTEGER AS days_over_plan
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id, ts::DATE) AS calls_that_day FROM call_ledger)
    GROUP BY user_id, call_month
)
SELECT *, 100 * cost_usd / nullif(sum(cost_usd) OVER (PARTITION BY call_month), 0) AS share_pct,
    sum(cost_usd) OVER (PARTITION BY user_id ORDER BY call_month) AS cumulative_usd
FROM months
