-- uses: priced_loads
SELECT *, order_id IS NOT NULL AND restaurant_name IS NOT NULL AND precedence = 1 AS kept
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id, restaurant_name IS NULL
        ORDER BY order_date, customer_id, area, restaurant_name, amount, delivery_time, loaded_at
    ) AS precedence
    FROM priced_loads
)
