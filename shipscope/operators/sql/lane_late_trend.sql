WITH x AS (SELECT s.seller_state AS ss, c.customer_state AS cs, o.order_delivered_carrier_date AS car, o.order_delivered_customer_date AS arr, o.order_purchase_timestamp AS pur, CASE WHEN o.order_delivered_customer_date > o.order_estimated_delivery_date THEN 1 ELSE 0 END AS late, CAST(date_trunc('month', o.order_delivered_carrier_date + to_hours(12 * CAST((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_delivered_carrier_date)) // 86400000000 AS INTEGER))) AS DATE) AS tmonth, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS pmonth
           FROM order_headers o JOIN order_items i ON i.order_id = o.order_id LEFT JOIN customers c ON c.customer_id = o.customer_id
  LEFT JOIN sellers s ON s.seller_id = i.seller_id LEFT JOIN (SELECT geolocation_zip_code_prefix AS zip, median(geolocation_lat) AS lat, median(geolocation_lng) AS lng FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1) zs ON zs.zip = s.seller_zip_code_prefix LEFT JOIN (SELECT geolocation_zip_code_prefix AS zip, median(geolocation_lat) AS lat, median(geolocation_lng) AS lng FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1) zc ON zc.zip = c.customer_zip_code_prefix WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL AND o.order_delivered_customer_date IS NOT NULL)
SELECT 'hub_hub_transit' AS lane, tmonth AS month, count(*)::BIGINT AS rows, avg(late)::DOUBLE AS late_rate FROM x WHERE ss = 'SP' AND cs = 'SP' AND car IS NOT NULL GROUP BY 2 HAVING count(*) >= 300
UNION ALL
SELECT 'hub_hub', pmonth, count(*)::BIGINT, avg(late)::DOUBLE FROM x WHERE ss = 'SP' AND cs = 'SP' GROUP BY 2 HAVING count(*) >= 50
UNION ALL
SELECT 'other_hub', pmonth, count(*)::BIGINT, avg(late)::DOUBLE FROM x WHERE cs = 'SP' AND ss IS NOT NULL AND ss <> 'SP' GROUP BY 2 HAVING count(*) >= 50
