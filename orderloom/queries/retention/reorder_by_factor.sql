-- uses: labelled_orders
SELECT factor, factor_value,
    count(*) FILTER (is_late = 1) AS late_orders, count(*) FILTER (is_late = 0) AS on_time_orders,
    100 * avg(repeated) FILTER (is_late = 1) AS late_reorder_pct,
    100 * avg(repeated) FILTER (is_late = 0) AS on_time_reorder_pct
FROM (
    SELECT is_late, repeated, unnest(['restaurant', 'area', 'price_band']) AS factor,
        unnest([restaurant, area, (floor(amount_inr / 100)::HUGEINT * 100)::VARCHAR]) AS factor_value
    FROM labelled_orders
)
GROUP BY factor, factor_value
