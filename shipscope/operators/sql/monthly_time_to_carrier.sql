SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month, count(*)::BIGINT AS orders, avg(CAST((epoch_us(order_delivered_carrier_date) - epoch_us(order_purchase_timestamp)) // 86400000000 AS INTEGER))::DOUBLE AS avg_days_to_carrier
FROM order_headers WHERE order_delivered_carrier_date IS NOT NULL AND order_purchase_timestamp IS NOT NULL GROUP BY 1
