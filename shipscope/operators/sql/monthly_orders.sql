SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month, count(*)::BIGINT AS orders
FROM order_headers WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL GROUP BY 1
