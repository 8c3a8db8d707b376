WITH b AS (SELECT CASE WHEN (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) < 259200000000 THEN '1-3 days' WHEN (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) < 604800000000 THEN '3-7 days' WHEN (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) < 1209600000000 THEN '7-14 days' WHEN (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) < 2592000000000 THEN '14-30 days' ELSE '30+ days' END AS bucket FROM order_headers WHERE order_status = 'delivered')
SELECT bucket, CAST(CASE bucket WHEN '1-3 days' THEN 1 WHEN '3-7 days' THEN 2 WHEN '7-14 days' THEN 3 WHEN '14-30 days' THEN 4 WHEN '30+ days' THEN 5 END AS INTEGER) AS ordinal, count(*)::BIGINT AS orders FROM b GROUP BY 1
