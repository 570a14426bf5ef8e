-- uses: clean_orders
SELECT area, count(*) FILTER (is_late = 1) AS late_deliveries
FROM clean_orders GROUP BY area ORDER BY late_deliveries DESC, area NULLS LAST LIMIT 10
