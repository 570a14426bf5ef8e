-- uses: labelled_orders
SELECT order_month, round(100 * avg(repeated), 1) AS reorder_rate_pct FROM labelled_orders GROUP BY order_month
