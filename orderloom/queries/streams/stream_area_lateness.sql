-- uses: clean_orders
SELECT area, window_start, count(*) AS orders, sum(is_late)::BIGINT AS late_orders, 100 * avg(is_late) AS late_pct,
    avg(delivery_minutes) AS avg_delivery_min
FROM (SELECT *, order_date - unnest(range(7))::INTEGER AS window_start FROM clean_orders WHERE order_date IS NOT NULL)
GROUP BY area, window_start
