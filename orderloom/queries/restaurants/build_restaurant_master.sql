-- uses: winning_rules
SELECT source_name, coalesce(golden_name, trim(source_name, ' ')) AS golden_name
FROM (SELECT DISTINCT restaurant_name AS source_name FROM orders_raw)
LEFT JOIN winning_rules ON match_key = lower(trim(source_name, ' '))
