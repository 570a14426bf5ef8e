-- uses: clean_orders
SELECT
    count(*) - count(order_id) AS test_missing_ids,
    count(*) - count(DISTINCT order_id) AS test_duplicate_ids,
    count(*) - count(order_date) AS test_unparsed_dates,
    count(DISTINCT area) - 8 AS test_unexpected_areas
FROM clean_orders
