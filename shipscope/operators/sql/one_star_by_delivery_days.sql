SELECT CAST((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) // 86400000000 AS INTEGER) AS delivery_time, count(*)::BIGINT AS reviews, count(*) FILTER (WHERE review_score = 1)::BIGINT AS one_star,
       100.0::DOUBLE * count(*) FILTER (WHERE review_score = 1) / count(*) AS one_star_pct
FROM order_headers o JOIN (SELECT DISTINCT * FROM order_reviews) r USING (order_id) WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL GROUP BY 1
