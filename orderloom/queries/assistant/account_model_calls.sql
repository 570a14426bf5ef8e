-- uses: call_ledger
SELECT call_id, status, sql_text, tokens_in, tokens_out, tokens_total, cost_usd FROM call_ledger
