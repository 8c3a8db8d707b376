SELECT i.seller_id, c.customer_state, count(*)::BIGINT AS rows, count(*) FILTER (WHERE coalesce(order_delivered_customer_date <= order_estimated_delivery_date, false))::BIGINT AS on_time,
       100.0::DOUBLE * count(*) FILTER (WHERE coalesce(order_delivered_customer_date <= order_estimated_delivery_date, false)) / count(*) AS otd
FROM order_headers o JOIN order_items i USING (order_id) LEFT JOIN customers c USING (customer_id)
WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL AND order_purchase_timestamp >= TIMESTAMP '2018-03-01' AND order_purchase_timestamp < TIMESTAMP '2018-04-01' GROUP BY 1, 2
