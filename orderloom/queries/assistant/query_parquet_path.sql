SELECT area, strftime(order_date, '%Y-%m') AS order_month, count(*) AS orders, avg(delivery_minutes) AS avg_delivery_min
FROM typed_orders GROUP BY ALL
