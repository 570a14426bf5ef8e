-- uses: sequenced_orders
SELECT source_id, customer_id, order_date, order_seq, next_order_date, gap_days::INTEGER AS gap_days
FROM sequenced_orders
