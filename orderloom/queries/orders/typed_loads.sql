-- uses: ranked_loads, parse_order_dates, parse_delivery_times
SELECT r.order_id AS source_id, trim(r.order_id, ' ') AS order_id, d.order_date, d.order_month, customer_id,
    upper(trim(area, ' ')) AS area, golden_name AS restaurant, amount_inr, delivery_minutes,
    coalesce(is_late, 0) AS is_late, r.order_date AS raw_date, r.area AS raw_area, loaded_at, precedence
FROM ranked_loads r
LEFT JOIN parse_order_dates d ON d.raw_text = r.order_date
LEFT JOIN parse_delivery_times t ON t.raw_text = delivery_time
WHERE r.order_id IS NOT NULL AND restaurant_name IS NOT NULL
