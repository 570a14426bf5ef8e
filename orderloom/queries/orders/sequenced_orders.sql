-- uses: typed_loads
SELECT *, next_order_date - order_date AS gap_days,
    if(order_date > '2026-05-31', NULL, coalesce(gap_days <= 30, false)::INTEGER) AS reordered_within_30_days
FROM (
    SELECT *, row_number() OVER history AS order_seq, lead(order_date) OVER history AS next_order_date
    FROM typed_loads WHERE precedence = 1
    WINDOW history AS (PARTITION BY customer_id ORDER BY order_date NULLS LAST, order_id, source_id)
)
