-- uses: labelled_orders
SELECT if(is_late = 1, 'Late (over 45 min)', 'On time') AS delivery, count(*) AS orders,
    round(100 * avg(repeated), 1) AS reorder_rate_pct
FROM labelled_orders GROUP BY is_late
