-- uses: priced_loads
SELECT golden_name AS restaurant, count(*) AS orders, round(sum(amount_inr)) AS revenue_inr
FROM priced_loads WHERE restaurant_name IS NOT NULL GROUP BY golden_name
