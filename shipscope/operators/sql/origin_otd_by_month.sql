SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month, count(*)::BIGINT AS rows, count(*) FILTER (WHERE coalesce(order_delivered_customer_date <= order_estimated_delivery_date, false))::BIGINT AS on_time,
       100.0::DOUBLE * count(*) FILTER (WHERE coalesce(order_delivered_customer_date <= order_estimated_delivery_date, false)) / count(*) AS otd
FROM order_headers o JOIN order_items i USING (order_id) JOIN sellers s ON s.seller_id = i.seller_id
WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL AND s.seller_state = 'SP' GROUP BY 1
