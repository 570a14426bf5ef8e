-- uses: parse_order_dates, parse_amounts, parse_delivery_times
SELECT loaded_at::DATE AS load_date, count(*) AS loads,
    count(*) - count(order_id) AS missing_order_ids,
    count(*) - count(amount) AS missing_amounts,
    count(*) - count(d.order_date) AS unparsed_dates,
    count(amount) - count(amount_inr) AS unparsed_amounts,
    count(delivery_time) - count(delivery_minutes) AS unparsed_times,
    count(*) FILTER (loaded_at::DATE - d.order_date > 1) AS late_loads,
    max(loaded_at::DATE - d.order_date)::INTEGER AS max_lag_days
FROM orders_raw r
LEFT JOIN parse_order_dates d ON d.raw_text = r.order_date
LEFT JOIN parse_amounts a ON a.raw_text = amount
LEFT JOIN parse_delivery_times t ON t.raw_text = delivery_time
GROUP BY load_date
