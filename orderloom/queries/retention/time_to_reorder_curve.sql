-- uses: sequenced_orders
WITH observed AS (
    SELECT is_late, gap_days, coalesce(gap_days, max(order_date) OVER () - order_date) AS duration,
        unnest(generate_series(0, 60))::INTEGER AS days_after
    FROM sequenced_orders WHERE order_date IS NOT NULL
), risks AS (
    SELECT is_late, days_after, count(*) FILTER (duration >= days_after) AS at_risk,
        count(*) FILTER (gap_days = days_after) AS reorders
    FROM observed GROUP BY is_late, days_after
)
SELECT *, 100 * (1 - product(if(at_risk = 0, 1, 1 - reorders / at_risk))
    OVER (PARTITION BY is_late ORDER BY days_after)) AS returned_pct
FROM risks
