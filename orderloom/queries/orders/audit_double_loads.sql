SELECT order_id AS source_id, count(*) AS loads,
    count(DISTINCT [order_date, customer_id, area, restaurant_name, amount, delivery_time]) AS versions,
    concat_ws(',',
        CASE WHEN count(DISTINCT [order_date]) > 1 THEN 'order_date' END,
        CASE WHEN count(DISTINCT [customer_id]) > 1 THEN 'customer_id' END,
        CASE WHEN count(DISTINCT [area]) > 1 THEN 'area' END,
        CASE WHEN count(DISTINCT [restaurant_name]) > 1 THEN 'restaurant_name' END,
        CASE WHEN count(DISTINCT [amount]) > 1 THEN 'amount' END,
        CASE WHEN count(DISTINCT [delivery_time]) > 1 THEN 'delivery_time' END
    ) AS differing_columns,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM orders_raw WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
