SELECT CAST((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_estimated_delivery_date)) // 86400000000 AS INTEGER) AS delay_time, count(*)::BIGINT AS orders
FROM order_headers o LEFT JOIN customers c ON c.customer_id = o.customer_id
WHERE (epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_estimated_delivery_date)) // 86400000000 > 0 GROUP BY 1
