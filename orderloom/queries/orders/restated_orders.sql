-- uses: sequenced_orders, typed_loads
WITH earlier AS (
    SELECT *, if(order_date > '2026-05-31', NULL, coalesce(
        lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id, source_id) - order_date <= 30,
        false
    )::INTEGER) AS old_label
    FROM (
        FROM typed_loads WHERE loaded_at < '2026-06-15'
        QUALIFY precedence = min(precedence) OVER (PARTITION BY source_id)
    )
)
SELECT n.source_id, CASE
    WHEN o.source_id IS NULL THEN 'added'
    WHEN (o.order_date, o.customer_id, o.area, o.restaurant, o.amount_inr, o.delivery_minutes) IS DISTINCT FROM
         (n.order_date, n.customer_id, n.area, n.restaurant, n.amount_inr, n.delivery_minutes) THEN 'corrected'
    WHEN old_label IS DISTINCT FROM reordered_within_30_days THEN 'relabelled'
END AS change_kind, n.order_month, old_label, reordered_within_30_days AS new_label
FROM sequenced_orders n LEFT JOIN earlier o ON o.source_id = n.source_id
WHERE change_kind IS NOT NULL
