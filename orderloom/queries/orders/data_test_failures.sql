-- uses: sequenced_orders
SELECT source_id, 'duplicate_id' AS failed_check, source_id AS raw_value
FROM sequenced_orders QUALIFY count(*) OVER (PARTITION BY order_id) > 1
UNION ALL
SELECT source_id, 'unparsed_date', raw_date FROM sequenced_orders WHERE order_date IS NULL
UNION ALL
SELECT source_id, 'unknown_area', raw_area FROM sequenced_orders ANTI JOIN delivery_areas USING (area)
WHERE area IS NOT NULL
