WITH s AS (SELECT order_id, count(DISTINCT seller_id) AS sellers FROM order_items GROUP BY 1)
SELECT sellers::BIGINT AS sellers, count(*)::BIGINT AS orders, count(*) FILTER (WHERE coalesce(order_delivered_customer_date <= order_estimated_delivery_date, false))::BIGINT AS on_time,
       100.0::DOUBLE * count(*) FILTER (WHERE coalesce(order_delivered_customer_date <= order_estimated_delivery_date, false)) / count(*) AS otd
FROM order_headers o LEFT JOIN s USING (order_id) GROUP BY 1
