-- uses: parse_amounts, build_restaurant_master
SELECT r.*, amount_inr, golden_name
FROM orders_raw r
LEFT JOIN parse_amounts ON raw_text = amount
LEFT JOIN build_restaurant_master ON source_name = restaurant_name
