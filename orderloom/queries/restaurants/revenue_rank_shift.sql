-- uses: revenue_by_raw_name, revenue_by_golden_name, build_restaurant_master
WITH as_typed AS (
    SELECT restaurant AS source_name, rank() OVER (ORDER BY revenue_inr DESC NULLS LAST) AS place
    FROM revenue_by_raw_name WHERE restaurant IS NOT NULL
), matched AS (
    SELECT *, rank() OVER (ORDER BY revenue_inr DESC NULLS LAST) AS rank_after FROM revenue_by_golden_name
)
SELECT restaurant, revenue_inr, count(*) AS spellings, min(place) AS rank_before, rank_after,
    min(place) - rank_after AS places_gained
FROM as_typed JOIN build_restaurant_master USING (source_name) JOIN matched ON restaurant = golden_name
GROUP BY restaurant, revenue_inr, rank_after
