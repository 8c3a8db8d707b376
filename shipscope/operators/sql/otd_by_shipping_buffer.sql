SELECT CAST((epoch_us(i.shipping_limit_date) - epoch_us(order_purchase_timestamp)) // 86400000000 AS INTEGER) AS buffer_days, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE coalesce(order_delivered_customer_date <= order_estimated_delivery_date, false))::BIGINT AS on_time, 100.0::DOUBLE * count(*) FILTER (WHERE coalesce(order_delivered_customer_date <= order_estimated_delivery_date, false)) / count(*) AS otd
FROM order_headers o JOIN order_items i USING (order_id) GROUP BY 1
