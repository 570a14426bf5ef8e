-- uses: clean_orders
SELECT order_month, count(*) AS orders, sum(amount_inr) AS amount_inr,
    count(*) FILTER (is_late = 1) AS late_orders,
    count(reordered_within_30_days) AS labelled_orders,
    count(*) FILTER (reordered_within_30_days = 1) AS reordered_orders
FROM clean_orders GROUP BY order_month
