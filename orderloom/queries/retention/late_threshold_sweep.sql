-- uses: labelled_orders
SELECT threshold_min,
    count(repeated) FILTER (late) AS late_orders, count(repeated) FILTER (NOT late) AS on_time_orders,
    100 * avg(repeated) FILTER (late) AS late_reorder_pct, 100 * avg(repeated) FILTER (NOT late) AS on_time_reorder_pct
FROM (
    SELECT *, coalesce(delivery_minutes > threshold_min, false) AS late
    FROM (SELECT unnest([30, 35, 40, 45, 50, 55, 60]) AS threshold_min) LEFT JOIN labelled_orders ON true
)
GROUP BY threshold_min
