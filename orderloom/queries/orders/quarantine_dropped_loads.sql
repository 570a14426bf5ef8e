-- uses: ranked_loads
SELECT order_id, order_date, customer_id, area, restaurant_name, amount, delivery_time, CASE
    WHEN order_id IS NULL THEN 'missing_id'
    WHEN restaurant_name IS NULL THEN 'missing_restaurant'
    WHEN bool_or(kept) OVER (
        PARTITION BY order_id, order_date, customer_id, area, restaurant_name, amount, delivery_time
    ) THEN 'exact_copy'
    ELSE 'conflicting_copy'
END AS reason
FROM ranked_loads QUALIFY NOT kept
