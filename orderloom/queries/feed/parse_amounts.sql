SELECT raw_text, loads,
    CASE WHEN regexp_full_match(number, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN number::DOUBLE END AS amount_inr
FROM (
    SELECT amount AS raw_text, count(*) AS loads, trim(replace(amount, '₹', ''), ' ') AS number
    FROM orders_raw GROUP BY amount
)
