WITH f AS (
WITH r AS (SELECT order_id, avg(review_score) AS s FROM (SELECT DISTINCT * FROM order_reviews) WHERE order_id IS NOT NULL GROUP BY 1),
p AS (SELECT order_id, sum(payment_value) AS paid FROM (SELECT DISTINCT * FROM order_payments) WHERE order_id IS NOT NULL GROUP BY 1),
f AS (SELECT order_id, sum(freight_value) AS freight FROM order_items GROUP BY 1),
b AS (SELECT o.order_id, c.customer_unique_id, o.order_purchase_timestamp AS order_purchase_timestamp, o.order_status,
        r.s::DOUBLE AS average_review_score, p.paid::DECIMAL(28,2) AS total_payment_value,
        (p.paid - f.freight)::DECIMAL(28,2) AS payment_less_shipping,
        CAST((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) // 86400000000 AS INTEGER) AS delivery_time, CAST((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_estimated_delivery_date)) // 86400000000 AS INTEGER) AS delay_time,
        CASE WHEN o.order_delivered_customer_date IS NULL THEN 'Not Delivered'
             WHEN (epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_estimated_delivery_date)) < -5 * 86400000000 THEN 'Very Early'
             WHEN (epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_estimated_delivery_date)) < 86400000000 THEN 'ontime'
             WHEN (epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_estimated_delivery_date)) < 10 * 86400000000 THEN 'Late' ELSE 'Very Late' END AS delivery_performance
      FROM order_headers o LEFT JOIN customers c USING (customer_id) LEFT JOIN r USING (order_id) LEFT JOIN p USING (order_id) LEFT JOIN f USING (order_id))
SELECT *, CASE WHEN customer_unique_id IS NOT NULL THEN CAST(row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp ASC NULLS LAST, order_id) AS INTEGER) END AS nth_order FROM b
)
SELECT delay_time, count(*)::BIGINT AS orders, count(*) FILTER (WHERE average_review_score < 2)::BIGINT AS low_score,
  100.0::DOUBLE * count(*) FILTER (WHERE average_review_score < 2) / count(*) AS low_score_pct FROM f WHERE delay_time IS NOT NULL GROUP BY 1
