SELECT seller_id, count(*)::BIGINT AS items FROM order_headers o JOIN order_items i USING (order_id)
WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL AND order_purchase_timestamp >= TIMESTAMP '2018-03-01' AND order_purchase_timestamp < TIMESTAMP '2018-04-01' GROUP BY 1
