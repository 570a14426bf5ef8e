WITH texts AS (
    SELECT order_date AS raw_text, count(*) AS loads, trim(order_date, ' ') AS text FROM orders_raw GROUP BY order_date
), shaped AS (
    SELECT *, CASE
        WHEN regexp_full_match(text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN 'iso'
        WHEN regexp_full_match(text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN 'day_first'
        WHEN regexp_full_match(text, '[A-Za-z]{3} [0-9]{1,2} [0-9]{4}') THEN 'month_name'
    END AS shape, regexp_split_to_array(lower(text), '[-/ ]') AS part
    FROM texts
), dated AS (
    SELECT *, try_cast(CASE
        WHEN contains(text, '0000') THEN NULL
        WHEN shape = 'iso' THEN text
        WHEN shape = 'day_first' THEN part[3] || '-' || part[2] || '-' || part[1]
        WHEN shape = 'month_name' THEN part[3] || '-' || list_position(
            ['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'], part[1]
        ) || '-' || part[2]
    END AS DATE) AS order_date
    FROM shaped
)
SELECT raw_text, loads, order_date,
    CASE WHEN order_date IS NOT NULL THEN shape END AS date_form,
    left(order_date::VARCHAR, 7) AS order_month
FROM dated
