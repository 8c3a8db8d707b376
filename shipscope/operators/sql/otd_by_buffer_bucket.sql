WITH d AS (
SELECT CAST((epoch_us(i.shipping_limit_date) - epoch_us(order_purchase_timestamp)) // 86400000000 AS INTEGER) AS buffer_days, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE coalesce(order_delivered_customer_date <= order_estimated_delivery_date, false))::BIGINT AS on_time, 100.0::DOUBLE * count(*) FILTER (WHERE coalesce(order_delivered_customer_date <= order_estimated_delivery_date, false)) / count(*) AS otd
FROM order_headers o JOIN order_items i USING (order_id) GROUP BY 1
),
b AS (SELECT *, CASE WHEN buffer_days > 0 AND buffer_days <= 5 THEN 5 WHEN buffer_days > 5 AND buffer_days <= 10 THEN 10 WHEN buffer_days > 10 AND buffer_days <= 20 THEN 20 WHEN buffer_days > 20 AND buffer_days <= 30 THEN 30 WHEN buffer_days > 30 AND buffer_days <= 50 THEN 50 WHEN buffer_days > 50 AND buffer_days <= 100 THEN 100 WHEN buffer_days > 100 AND buffer_days <= 150 THEN 150 END AS bucket_upper FROM d)
SELECT CAST(bucket_upper AS INTEGER) AS bucket_upper, count(*)::BIGINT AS days, avg(otd)::DOUBLE AS avg_otd FROM b WHERE bucket_upper IS NOT NULL GROUP BY 1
