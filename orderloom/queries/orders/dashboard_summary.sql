-- uses: clean_orders
SELECT
    coalesce(nullif(concat_ws('_',
        CASE WHEN grouping(order_month) = 0 THEN 'month' END,
        CASE WHEN grouping(area) = 0 THEN 'area' END,
        CASE WHEN grouping(restaurant) = 0 THEN 'restaurant' END
    ), ''), 'total') AS grain,
    order_month, area, restaurant, count(*) AS orders, count(DISTINCT customer_id) AS customers,
    sum(amount_inr) AS revenue_inr, avg(delivery_minutes) AS avg_delivery_min,
    100 * avg(is_late) AS late_pct, 100 * avg(reordered_within_30_days) AS reorder_rate_pct
FROM clean_orders
GROUP BY GROUPING SETS ((), (order_month), (area), (restaurant), (order_month, area), (order_month, restaurant))
HAVING count(*) > 0
