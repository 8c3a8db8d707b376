SELECT order_status, count(*)::BIGINT AS rows, avg(r.review_score)::DOUBLE AS avg_score, avg(CAST((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) // 86400000000 AS INTEGER))::DOUBLE AS avg_delivery_days
FROM order_headers o LEFT JOIN (SELECT DISTINCT * FROM order_reviews) r USING (order_id)
GROUP BY 1
