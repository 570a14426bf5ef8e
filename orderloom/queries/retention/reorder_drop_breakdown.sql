-- uses: labelled_orders
WITH months AS (
    SELECT order_month, count(*) AS orders, 100 * avg(is_late) AS late_pct, 100 * avg(repeated) AS reorder_rate_pct,
        avg(repeated) FILTER (is_late = 1) - avg(repeated) FILTER (is_late = 0) AS gap
    FROM labelled_orders WHERE order_date IS NOT NULL GROUP BY order_month
)
SELECT * EXCLUDE (gap),
    reorder_rate_pct - first_value(reorder_rate_pct) OVER so_far AS change_pts,
    (late_pct - first_value(late_pct) OVER so_far) * first_value(gap) OVER so_far AS lateness_pts,
    change_pts - lateness_pts AS other_pts
FROM months WINDOW so_far AS (ORDER BY order_month)
