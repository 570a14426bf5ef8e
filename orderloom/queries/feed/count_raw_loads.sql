SELECT count(*) AS rows_loaded FROM orders_raw
