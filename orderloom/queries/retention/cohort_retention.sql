-- uses: sequenced_orders
WITH attributed AS (
    FROM sequenced_orders WHERE order_date IS NOT NULL AND customer_id IS NOT NULL
), firsts AS (
    SELECT customer_id, order_date AS first_date, order_month AS cohort_month, is_late AS first_late,
        count(*) OVER (PARTITION BY order_month, is_late) AS cohort_customers
    FROM attributed WHERE order_seq = 1
)
SELECT cohort_month, first_late, date_diff('month', first_date, order_date)::INTEGER AS months_since, cohort_customers,
    count(DISTINCT customer_id) AS active_customers, 100 * active_customers / cohort_customers AS retention_pct
FROM attributed JOIN firsts USING (customer_id) GROUP BY cohort_month, first_late, months_since, cohort_customers
