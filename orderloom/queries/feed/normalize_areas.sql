SELECT raw_text, loads, area,
    count(*) OVER (PARTITION BY area) AS spellings,
    coalesce(area IN (SELECT area FROM delivery_areas), false) AS is_served
FROM (SELECT r.area AS raw_text, count(*) AS loads, upper(trim(r.area, ' ')) AS area FROM orders_raw r GROUP BY r.area)
