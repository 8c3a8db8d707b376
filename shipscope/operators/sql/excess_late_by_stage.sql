WITH d AS (SELECT 'seller' AS stage, seller_days AS day, late FROM (SELECT CAST(floor((epoch_us(o.order_delivered_carrier_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0) AS INTEGER) AS seller_days, CAST(floor((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_delivered_carrier_date)) / 86400000000.0) AS INTEGER) AS carrier_days, CASE WHEN o.order_delivered_customer_date > o.order_estimated_delivery_date THEN 1 ELSE 0 END AS late FROM order_headers o LEFT JOIN order_items i USING (order_id) WHERE o.order_purchase_timestamp IS NOT NULL AND o.order_delivered_carrier_date IS NOT NULL) UNION ALL SELECT 'carrier', carrier_days, late FROM (SELECT CAST(floor((epoch_us(o.order_delivered_carrier_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0) AS INTEGER) AS seller_days, CAST(floor((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_delivered_carrier_date)) / 86400000000.0) AS INTEGER) AS carrier_days, CASE WHEN o.order_delivered_customer_date > o.order_estimated_delivery_date THEN 1 ELSE 0 END AS late FROM order_headers o LEFT JOIN order_items i USING (order_id) WHERE o.order_purchase_timestamp IS NOT NULL AND o.order_delivered_carrier_date IS NOT NULL)),
g AS (SELECT stage, day, count(*) AS n, sum(late) AS l FROM d GROUP BY 1, 2)
SELECT stage, sum(n)::BIGINT AS rows, sum(l)::BIGINT AS late_rows,
  coalesce(sum(CASE WHEN (stage = 'seller' AND day >= 4) OR (stage = 'carrier' AND day >= 12)
                    THEN (l::DOUBLE / n - CASE WHEN stage = 'seller' THEN 0.080 ELSE 0.030629 END) * n END), 0)::DOUBLE AS excess_late
FROM g GROUP BY 1
