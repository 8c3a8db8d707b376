SELECT 'carrier' AS by, carrier_days AS day, count(*)::BIGINT AS rows, avg(seller_days)::DOUBLE AS mean_other_days FROM (SELECT CAST(floor((epoch_us(o.order_delivered_carrier_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0) AS INTEGER) AS seller_days, CAST(floor((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_delivered_carrier_date)) / 86400000000.0) AS INTEGER) AS carrier_days, CASE WHEN o.order_delivered_customer_date > o.order_estimated_delivery_date THEN 1 ELSE 0 END AS late FROM order_headers o LEFT JOIN order_items i USING (order_id) WHERE o.order_purchase_timestamp IS NOT NULL AND o.order_delivered_carrier_date IS NOT NULL) WHERE carrier_days IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'seller', seller_days, count(*)::BIGINT, avg(carrier_days)::DOUBLE FROM (SELECT CAST(floor((epoch_us(o.order_delivered_carrier_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0) AS INTEGER) AS seller_days, CAST(floor((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_delivered_carrier_date)) / 86400000000.0) AS INTEGER) AS carrier_days, CASE WHEN o.order_delivered_customer_date > o.order_estimated_delivery_date THEN 1 ELSE 0 END AS late FROM order_headers o LEFT JOIN order_items i USING (order_id) WHERE o.order_purchase_timestamp IS NOT NULL AND o.order_delivered_carrier_date IS NOT NULL) WHERE seller_days IS NOT NULL GROUP BY 2
