SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month, count(*)::BIGINT AS orders,
       count(*) FILTER (WHERE coalesce(order_delivered_customer_date <= order_estimated_delivery_date, false))::BIGINT AS on_time,
       100.0::DOUBLE * count(*) FILTER (WHERE coalesce(order_delivered_customer_date <= order_estimated_delivery_date, false)) / count(*) AS otd
FROM order_headers
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
GROUP BY 1 HAVING count(*) > 50
