-- uses: clean_orders
SELECT restaurant, round(sum(amount_inr), 1) AS revenue_inr
FROM clean_orders GROUP BY restaurant ORDER BY revenue_inr DESC NULLS LAST, restaurant LIMIT 10
