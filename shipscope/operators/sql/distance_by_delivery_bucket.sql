SELECT CASE WHEN (epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) < 86400000000 THEN '1 days' WHEN (epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) < 259200000000 THEN '1-3 days' WHEN (epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) < 604800000000 THEN '3-7 days' WHEN (epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) < 1209600000000 THEN '7-14 days' ELSE '14+ days' END AS bucket, count(*)::BIGINT AS rows, avg((12742.0 * asin(CASE WHEN sqrt((pow(sin(radians(zc.lat - zs.lat) / 2), 2) + cos(radians(zs.lat)) * cos(radians(zc.lat)) * pow(sin(radians(zc.lng - zs.lng) / 2), 2))) > 1 THEN 1.0 ELSE sqrt((pow(sin(radians(zc.lat - zs.lat) / 2), 2) + cos(radians(zs.lat)) * cos(radians(zc.lat)) * pow(sin(radians(zc.lng - zs.lng) / 2), 2))) END)))::DOUBLE AS avg_distance
FROM order_headers o JOIN order_items i ON i.order_id = o.order_id LEFT JOIN customers c ON c.customer_id = o.customer_id
  LEFT JOIN sellers s ON s.seller_id = i.seller_id LEFT JOIN (SELECT geolocation_zip_code_prefix AS zip, median(geolocation_lat) AS lat, median(geolocation_lng) AS lng FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1) zs ON zs.zip = s.seller_zip_code_prefix LEFT JOIN (SELECT geolocation_zip_code_prefix AS zip, median(geolocation_lat) AS lat, median(geolocation_lng) AS lng FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1) zc ON zc.zip = c.customer_zip_code_prefix GROUP BY 1 HAVING count(*) > 50
