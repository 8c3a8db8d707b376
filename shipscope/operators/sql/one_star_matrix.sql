WITH x AS (SELECT CAST((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) // 86400000000 AS INTEGER) AS delivery_time, CAST((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_estimated_delivery_date)) // 86400000000 AS INTEGER) AS dl, review_score FROM order_headers o JOIN (SELECT DISTINCT * FROM order_reviews) r USING (order_id) WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL AND o.order_delivered_customer_date IS NOT NULL)
SELECT delivery_time, CASE WHEN count(*) FILTER (WHERE dl = 0) >= 10 THEN 100.0::DOUBLE * count(*) FILTER (WHERE dl = 0 AND review_score = 1) / count(*) FILTER (WHERE dl = 0) END AS late_0, CASE WHEN count(*) FILTER (WHERE dl = 1) >= 10 THEN 100.0::DOUBLE * count(*) FILTER (WHERE dl = 1 AND review_score = 1) / count(*) FILTER (WHERE dl = 1) END AS late_1, CASE WHEN count(*) FILTER (WHERE dl = 2) >= 10 THEN 100.0::DOUBLE * count(*) FILTER (WHERE dl = 2 AND review_score = 1) / count(*) FILTER (WHERE dl = 2) END AS late_2, CASE WHEN count(*) FILTER (WHERE dl = 3) >= 10 THEN 100.0::DOUBLE * count(*) FILTER (WHERE dl = 3 AND review_score = 1) / count(*) FILTER (WHERE dl = 3) END AS late_3, CASE WHEN count(*) FILTER (WHERE dl = 4) >= 10 THEN 100.0::DOUBLE * count(*) FILTER (WHERE dl = 4 AND review_score = 1) / count(*) FILTER (WHERE dl = 4) END AS late_4, CASE WHEN count(*) FILTER (WHERE dl = 5) >= 10 THEN 100.0::DOUBLE * count(*) FILTER (WHERE dl = 5 AND review_score = 1) / count(*) FILTER (WHERE dl = 5) END AS late_5, CASE WHEN count(*) FILTER (WHERE dl = 6) >= 10 THEN 100.0::DOUBLE * count(*) FILTER (WHERE dl = 6 AND review_score = 1) / count(*) FILTER (WHERE dl = 6) END AS late_6 FROM x GROUP BY 1
