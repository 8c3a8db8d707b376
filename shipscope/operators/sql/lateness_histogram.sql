WITH b AS (SELECT CASE WHEN (epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) < 86400000000 THEN '0-1 days' WHEN (epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) < 259200000000 THEN '1-3 days' WHEN (epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) < 604800000000 THEN '3-7 days' WHEN (epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) < 1209600000000 THEN '7-14 days' ELSE '14+ days' END AS bucket FROM order_headers WHERE order_status = 'delivered' AND order_delivered_customer_date > order_estimated_delivery_date)
SELECT bucket, CAST(CASE bucket WHEN '0-1 days' THEN 1 WHEN '1-3 days' THEN 2 WHEN '3-7 days' THEN 3 WHEN '7-14 days' THEN 4 WHEN '14+ days' THEN 5 END AS INTEGER) AS ordinal, count(*)::BIGINT AS orders FROM b GROUP BY 1
