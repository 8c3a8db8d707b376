WITH o AS (SELECT order_id, customer_unique_id AS person, date_trunc('month', order_purchase_timestamp)::DATE AS month,
                  row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id) AS nth,
                  CASE WHEN order_delivered_customer_date IS NULL OR order_estimated_delivery_date IS NULL THEN 'unknown'
                       WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 'late' ELSE 'on_time' END AS delivery
           FROM order_headers JOIN customers USING (customer_id) WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
f AS (SELECT person, month AS cohort_month, delivery AS first_delivery FROM o WHERE nth = 1),
n AS (SELECT cohort_month, first_delivery, count(*) AS people FROM f GROUP BY ALL),
s AS (SELECT order_id, sum(price) AS spend FROM order_items GROUP BY 1)
SELECT cohort_month, first_delivery, date_diff('month', cohort_month, month)::INT AS months_since, people, count(DISTINCT person) AS active,
       100.0::DOUBLE * count(DISTINCT person) / people AS retention_pct, count(*) AS orders, coalesce(sum(spend), 0)::DECIMAL(28,2) AS spend
FROM o JOIN f USING (person) JOIN n USING (cohort_month, first_delivery) LEFT JOIN s USING (order_id) GROUP BY cohort_month, first_delivery, months_since, people
