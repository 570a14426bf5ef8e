SELECT *, CASE
    WHEN line_text = '' THEN 'empty'
    WHEN line_text = 'Order ID,Order Date,Customer,Area,Restaurant Name,Amount,Delivery Time' THEN 'header'
    WHEN regexp_matches(line_text, '[\r\n]') THEN 'rejected'
    WHEN regexp_full_match(',' || line_text, '(,([^",]*|"([^"]|"")*")){7}') THEN 'good'
    ELSE 'rejected'
END AS kind
FROM order_feed_lines
