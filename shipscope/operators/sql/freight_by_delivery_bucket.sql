SELECT CASE WHEN (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) < 86400000000 THEN '0-1 days' WHEN (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) < 259200000000 THEN '1-3 days' WHEN (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) < 604800000000 THEN '3-7 days' WHEN (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) < 1209600000000 THEN '7-14 days' WHEN (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) < 2592000000000 THEN '14-30 days' ELSE '30+ days' END AS bucket, count(*)::BIGINT AS items, (sum(freight_value)::DOUBLE / count(freight_value)) AS avg_freight
FROM order_headers o JOIN order_items i USING (order_id) WHERE order_status = 'delivered' AND order_approved_at IS NOT NULL AND order_delivered_carrier_date IS NOT NULL AND order_delivered_customer_date IS NOT NULL AND order_delivered_customer_date > order_estimated_delivery_date GROUP BY 1
