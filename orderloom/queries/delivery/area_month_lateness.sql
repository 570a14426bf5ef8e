-- uses: clean_orders
WITH months AS (
    SELECT area, order_month, 12 * year(min(order_date)) + month(min(order_date)) AS month_no, count(*) AS orders,
        avg(delivery_minutes) AS avg_delivery_min, 100 * avg(is_late) AS late_pct
    FROM clean_orders WHERE order_date IS NOT NULL GROUP BY area, order_month
)
SELECT m.* EXCLUDE (month_no), m.avg_delivery_min - p.avg_delivery_min AS change_min
FROM months m LEFT JOIN months p ON p.area IS NOT DISTINCT FROM m.area AND p.month_no = m.month_no - 1
