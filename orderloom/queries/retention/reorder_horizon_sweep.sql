-- uses: sequenced_orders
SELECT horizon_days, order_month, last_date - horizon_days AS cutoff_date, count(*) AS orders,
    count(*) FILTER (gap_days <= horizon_days) AS reordered, 100 * reordered / count(*) AS reorder_rate_pct
FROM (SELECT *, max(order_date) OVER () AS last_date, unnest([7, 14, 30, 60]) AS horizon_days FROM sequenced_orders)
WHERE order_date <= cutoff_date GROUP BY horizon_days, order_month, last_date
