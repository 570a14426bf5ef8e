-- uses: priced_loads
SELECT restaurant_name AS source_name, golden_name, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM priced_loads GROUP BY restaurant_name, golden_name
