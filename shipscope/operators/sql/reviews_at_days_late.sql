WITH x AS (SELECT CAST((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) // 86400000000 AS INTEGER) AS delivery_time, CAST((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_estimated_delivery_date)) // 86400000000 AS INTEGER) AS dl FROM order_headers o JOIN (SELECT DISTINCT * FROM order_reviews) r USING (order_id) WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL AND o.order_delivered_customer_date IS NOT NULL)
SELECT delivery_time, count(*)::BIGINT AS reviews, count(*) FILTER (WHERE dl = 5)::BIGINT AS reviews_at_days_late FROM x GROUP BY 1
