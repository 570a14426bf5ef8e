-- uses: sequenced_orders
SELECT order_id, order_date, order_month, customer_id, area, restaurant, amount_inr, delivery_minutes,
    is_late, reordered_within_30_days
FROM sequenced_orders
