-- uses: ranked_loads
SELECT golden_name AS restaurant,
    count(*) AS raw_loads,
    count(*) FILTER (order_id IS NULL) AS missing_id_loads,
    count(*) FILTER (order_id IS NOT NULL AND NOT kept) AS double_loads,
    count(*) FILTER (kept) AS clean_loads,
    coalesce(sum(amount_inr), 0) AS raw_inr,
    coalesce(sum(amount_inr) FILTER (order_id IS NULL), 0) AS missing_id_inr,
    coalesce(sum(amount_inr) FILTER (order_id IS NOT NULL AND NOT kept), 0) AS double_load_inr,
    coalesce(sum(amount_inr) FILTER (kept), 0) AS clean_inr
FROM ranked_loads WHERE restaurant_name IS NOT NULL GROUP BY golden_name
