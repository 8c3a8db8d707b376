WITH b AS (SELECT CASE WHEN (epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) < 0 THEN 'On Time' WHEN (epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) < 259200000000 THEN '1-3 days Late' WHEN (epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) < 604800000000 THEN '3-7 days Late' WHEN (epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) < 1209600000000 THEN '7-14 days Late' ELSE '14+ days Late' END AS bucket FROM order_headers WHERE order_status = 'delivered')
SELECT bucket, CAST(CASE bucket WHEN 'On Time' THEN 1 WHEN '1-3 days Late' THEN 2 WHEN '3-7 days Late' THEN 3 WHEN '7-14 days Late' THEN 4 WHEN '14+ days Late' THEN 5 END AS INTEGER) AS ordinal, count(*)::BIGINT AS orders FROM b GROUP BY 1
