-- uses: sequenced_orders
SELECT customer_id, order_date AS last_order_date, area, restaurant, delivery_minutes,
    count(*) OVER history AS orders, (sum(is_late) OVER history)::BIGINT AS late_orders,
    sum(amount_inr) OVER history AS spent_inr
FROM sequenced_orders WHERE order_date IS NOT NULL AND customer_id IS NOT NULL
WINDOW history AS (PARTITION BY customer_id)
QUALIFY next_order_date IS NULL AND is_late = 1 AND order_date <= '2026-05-31'
