-- uses: clean_orders
SELECT area, round(sum(delivery_minutes) / count(delivery_minutes), 1) AS avg_delivery_min,
    round(100 * (sum(is_late) / count(*)), 1) AS late_pct
FROM clean_orders GROUP BY area
