WITH s AS (SELECT CAST(floor((epoch_us(order_delivered_carrier_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0) AS INTEGER) AS seller_days, CAST(floor((epoch_us(order_delivered_customer_date) - epoch_us(order_delivered_carrier_date)) / 86400000000.0) AS INTEGER) AS carrier_days
           FROM order_headers o LEFT JOIN order_items i USING (order_id) WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_carrier_date IS NOT NULL)
SELECT count(*)::BIGINT AS pairs, CASE WHEN count(*) >= 2 AND stddev_samp(seller_days) > 0 AND stddev_samp(carrier_days) > 0 THEN corr(seller_days, carrier_days) END::DOUBLE AS correlation
FROM s WHERE seller_days < 20 AND carrier_days IS NOT NULL
