-- uses: clean_orders
SELECT area, count(*) AS orders,
    CASE WHEN count(DISTINCT day_no) > 1 THEN 30 * regr_slope(delivery_minutes, day_no) END AS minutes_per_30_days,
    CASE WHEN count(DISTINCT day_no) > 1 AND count(DISTINCT delivery_minutes) > 1
        THEN corr(delivery_minutes, day_no) END AS correlation
FROM (SELECT *, order_date - DATE '2026-01-01' AS day_no FROM clean_orders)
WHERE day_no IS NOT NULL AND delivery_minutes IS NOT NULL GROUP BY area
