-- uses: sequenced_orders, build_restaurant_master, parse_amounts
WITH linked AS (
    SELECT l.*, d.order_date IS NOT NULL AND l.customer_id IS NOT NULL AND golden_name IS NOT NULL AS decidable, (
        SELECT list(source_id) FROM sequenced_orders o
        WHERE o.order_date = d.order_date AND o.customer_id = l.customer_id AND o.restaurant = golden_name
            AND (o.area, o.amount_inr, o.delivery_minutes)
                IS NOT DISTINCT FROM (upper(trim(l.area, ' ')), a.amount_inr, t.delivery_minutes)
    ) AS matches, EXISTS (
        SELECT 1 FROM sequenced_orders o
        WHERE o.customer_id = l.customer_id AND reordered_within_30_days = 0
            AND d.order_date - o.order_date BETWEEN 0 AND 30
    ) AS follows_unrepeated
    FROM (
        SELECT order_date, customer_id, area, restaurant_name, amount, delivery_time, count(*) AS loads
        FROM orders_raw WHERE order_id IS NULL GROUP BY ALL
    ) l
    LEFT JOIN parse_order_dates d ON d.raw_text = l.order_date
    LEFT JOIN parse_amounts a ON a.raw_text = l.amount
    LEFT JOIN parse_delivery_times t ON t.raw_text = l.delivery_time
    LEFT JOIN build_restaurant_master ON source_name = l.restaurant_name
)
SELECT order_date, customer_id, area, restaurant_name, amount, delivery_time, loads,
    CASE WHEN NOT decidable THEN 'undecidable' WHEN matches IS NULL THEN 'lost' ELSE 'known' END AS outcome,
    if(decidable, coalesce(len(matches), 0), NULL) AS matching_orders,
    list_min(matches) AS source_id,
    if(decidable, matches IS NULL AND follows_unrepeated, NULL) AS hides_repeat
FROM linked
