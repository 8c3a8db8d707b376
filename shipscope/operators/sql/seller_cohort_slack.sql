WITH x AS (SELECT co.cohort, CAST(floor((epoch_us(i.shipping_limit_date) - epoch_us(o.order_delivered_carrier_date)) / 86400000000.0) AS INTEGER)::DOUBLE AS v FROM order_headers o JOIN order_items i USING (order_id) LEFT JOIN (SELECT seller_id, CASE WHEN 100.0::DOUBLE * sum(CASE WHEN o.order_delivered_customer_date > o.order_estimated_delivery_date THEN 1 ELSE 0 END) / count(*) > 10 THEN 'high_late' ELSE 'other' END AS cohort
   FROM order_headers o JOIN order_items i USING (order_id) WHERE o.order_purchase_timestamp IS NOT NULL AND o.order_delivered_carrier_date IS NOT NULL GROUP BY 1) co ON co.seller_id IS NOT DISTINCT FROM i.seller_id
           WHERE o.order_purchase_timestamp IS NOT NULL AND o.order_delivered_carrier_date IS NOT NULL)
SELECT cohort, count(*)::BIGINT AS items, avg(v)::DOUBLE AS mean, stddev_samp(v)::DOUBLE AS stddev, min(v)::DOUBLE AS min, quantile_cont(v, 0.25)::DOUBLE AS q1,
  quantile_cont(v, 0.5)::DOUBLE AS median, quantile_cont(v, 0.75)::DOUBLE AS q3, max(v)::DOUBLE AS max FROM x GROUP BY 1
