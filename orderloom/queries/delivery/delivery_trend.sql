-- uses: clean_orders
SELECT order_month, round(avg(delivery_minutes), 1) AS avg_delivery_min
FROM clean_orders WHERE area = 'OSKERBY' GROUP BY order_month
