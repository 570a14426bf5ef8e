WITH restored AS (
    SELECT printf('ORD-%05d', order_no) AS order_id, order_date, left(order_date::VARCHAR, 7) AS order_month,
        nullif(customer_id, '') AS customer_id, upper(trim(nullif(area, ''), ' ')) AS area,
        if(lower(trim(restaurant, ' '))
                IN ('dadi vembo''s rasoi', 'dadi vembos rasoi', 'dadi vembo''s rasoi - central'),
            'Dadi Vembo''s Rasoi', trim(restaurant, ' ')) AS restaurant,
        amount_inr::DOUBLE AS amount_inr, delivery_minutes, coalesce(delivery_minutes > 45, false)::INTEGER AS is_late
    FROM typed_orders t WHERE t.restaurant <> ''
)
SELECT *, if(order_date > '2026-05-31', NULL,
    coalesce(lead(order_date) OVER history - order_date <= 30, false)::INTEGER) AS reordered_within_30_days
FROM restored WINDOW history AS (PARTITION BY customer_id ORDER BY order_date NULLS LAST, order_id)
