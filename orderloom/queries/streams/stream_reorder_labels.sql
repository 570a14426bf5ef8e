-- uses: sequenced_orders
SELECT source_id, customer_id, order_date, reordered_within_30_days FROM sequenced_orders
