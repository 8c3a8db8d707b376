SELECT count(*)::BIGINT AS items, avg(((epoch_us(i.shipping_limit_date) - epoch_us(order_delivered_carrier_date)) / 86400000000.0))::DOUBLE AS avg_slack_days
FROM order_headers o JOIN order_items i USING (order_id) WHERE order_status = 'delivered' AND order_approved_at IS NOT NULL AND order_delivered_carrier_date IS NOT NULL AND order_delivered_customer_date IS NOT NULL AND order_delivered_customer_date > order_estimated_delivery_date
