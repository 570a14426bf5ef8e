-- uses: call_ledger
SELECT ts::DATE AS call_date, model_name, count(*) AS calls, sum(tokens_in)::BIGINT AS tokens_in,
    sum(tokens_out)::BIGINT AS tokens_out, sum(cost_usd) AS cost_usd
FROM call_ledger GROUP BY call_date, model_name
