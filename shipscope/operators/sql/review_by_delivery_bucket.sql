WITH d AS (SELECT false AS on_time_only, * FROM (SELECT CAST((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) // 86400000000 AS INTEGER) AS delivery_time, avg(review_score) AS avg_score FROM order_headers o JOIN (SELECT DISTINCT * FROM order_reviews) r USING (order_id)
   WHERE o.order_status = 'delivered'  GROUP BY 1) UNION ALL SELECT true, * FROM (SELECT CAST((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) // 86400000000 AS INTEGER) AS delivery_time, avg(review_score) AS avg_score FROM order_headers o JOIN (SELECT DISTINCT * FROM order_reviews) r USING (order_id)
   WHERE o.order_status = 'delivered' AND coalesce(o.order_delivered_customer_date <= o.order_estimated_delivery_date, false) GROUP BY 1)),
b AS (SELECT *, CASE WHEN delivery_time > 0 AND delivery_time <= 5 THEN 5 WHEN delivery_time > 5 AND delivery_time <= 10 THEN 10 WHEN delivery_time > 10 AND delivery_time <= 15 THEN 15 WHEN delivery_time > 15 AND delivery_time <= 20 THEN 20 WHEN delivery_time > 20 AND delivery_time <= 25 THEN 25 WHEN delivery_time > 25 AND delivery_time <= 30 THEN 30 WHEN delivery_time > 30 AND delivery_time <= 35 THEN 35 WHEN delivery_time > 35 AND delivery_time <= 40 THEN 40 WHEN delivery_time > 40 AND delivery_time <= 45 THEN 45 WHEN delivery_time > 45 AND delivery_time <= 50 THEN 50 END AS bucket_upper FROM d)
SELECT on_time_only, CAST(bucket_upper AS INTEGER) AS bucket_upper, avg(avg_score)::DOUBLE AS avg_score, count(*)::BIGINT AS days FROM b WHERE bucket_upper IS NOT NULL GROUP BY 1, 2
