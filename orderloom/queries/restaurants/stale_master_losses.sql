-- uses: priced_loads
SELECT restaurant_name, count(*) AS loads, sum(amount_inr) AS revenue_inr, min(loaded_at) AS first_loaded_at
FROM priced_loads ANTI JOIN (FROM orders_raw WHERE loaded_at < '2026-04-01') USING (restaurant_name)
GROUP BY restaurant_name
