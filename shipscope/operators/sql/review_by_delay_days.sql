SELECT CAST((epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) // 86400000000 AS INTEGER) AS delay_time, avg(review_score)::DOUBLE AS avg_score, count(*)::BIGINT AS reviews
FROM order_headers o JOIN (SELECT DISTINCT * FROM order_reviews) r USING (order_id) WHERE order_status = 'delivered' GROUP BY 1
