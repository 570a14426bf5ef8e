SELECT raw_text, loads,
    CASE WHEN regexp_full_match(number, '[+-]?[0-9]+') THEN try_cast(number AS INTEGER) END AS delivery_minutes,
    coalesce(delivery_minutes > 45, false)::INTEGER AS is_late
FROM (
    SELECT delivery_time AS raw_text, count(*) AS loads, trim(replace(delivery_time, 'min', ''), ' ') AS number
    FROM orders_raw GROUP BY delivery_time
)
