WITH d AS (SELECT 'seller' AS stage, seller_days AS day, late FROM (SELECT CAST(floor((epoch_us(o.order_delivered_carrier_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0) AS INTEGER) AS seller_days, CAST(floor((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_delivered_carrier_date)) / 86400000000.0) AS INTEGER) AS carrier_days, CASE WHEN o.order_delivered_customer_date > o.order_estimated_delivery_date THEN 1 ELSE 0 END AS late FROM order_headers o LEFT JOIN order_items i USING (order_id) WHERE o.order_purchase_timestamp IS NOT NULL AND o.order_delivered_carrier_date IS NOT NULL) UNION ALL SELECT 'carrier', carrier_days, late FROM (SELECT CAST(floor((epoch_us(o.order_delivered_carrier_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0) AS INTEGER) AS seller_days, CAST(floor((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_delivered_carrier_date)) / 86400000000.0) AS INTEGER) AS carrier_days, CASE WHEN o.order_delivered_customer_date > o.order_estimated_delivery_date THEN 1 ELSE 0 END AS late FROM order_headers o LEFT JOIN order_items i USING (order_id) WHERE o.order_purchase_timestamp IS NOT NULL AND o.order_delivered_carrier_date IS NOT NULL)),
g AS (SELECT stage, day, count(*) AS rows, avg(late)::DOUBLE AS late_rate, count(*) FILTER (WHERE late = 0) AS o, count(*) FILTER (WHERE late = 1) AS l
      FROM d WHERE day BETWEEN 0 AND 51 GROUP BY 1, 2)
SELECT stage, CAST(day AS INTEGER) AS day, rows::BIGINT AS rows, late_rate,
  o::DOUBLE / sum(o) OVER (PARTITION BY stage) AS ontime_share, l::DOUBLE / sum(l) OVER (PARTITION BY stage) AS late_share,
  sum(o) OVER (PARTITION BY stage ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DOUBLE / sum(o) OVER (PARTITION BY stage) AS ontime_cdf,
  sum(l) OVER (PARTITION BY stage ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DOUBLE / sum(l) OVER (PARTITION BY stage) AS late_cdf
FROM g
