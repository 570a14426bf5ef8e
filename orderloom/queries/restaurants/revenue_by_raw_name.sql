-- uses: priced_loads
SELECT restaurant_name AS restaurant, count(*) AS orders, round(sum(amount_inr)) AS revenue_inr
FROM priced_loads GROUP BY restaurant_name
