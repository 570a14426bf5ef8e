-- uses: call_ledger
SELECT model_name, plan_id, count(*) AS calls,
    avg(tokens_in * price_in + tokens_out * price_out) / 1e6 AS question_usd,
    question_usd * 10000 * 5 AS daily_usd, daily_usd * 365 AS yearly_usd, yearly_usd * nullif(usd_inr, 0) AS yearly_inr
FROM call_ledger, price_plans WHERE reply IS NOT NULL GROUP BY model_name, plan_id, usd_inr
