SELECT
    count(*) - count(order_id) AS missing_order_ids,
    count(*) - count(DISTINCT order_id) AS duplicate_or_missing_ids,
    count(*) - count(amount) AS missing_amounts,
    count(CASE WHEN starts_with(amount, '₹') THEN 1 END) AS amounts_with_rupee_sign,
    count(CASE WHEN contains(order_date, '/') THEN 1 END) AS dates_dd_mm_yyyy,
    count(CASE WHEN order_date GLOB '[A-Za-z]*' THEN 1 END) AS dates_like_jan_01,
    count(DISTINCT area) AS area_spellings_for_8_areas
FROM orders_raw
