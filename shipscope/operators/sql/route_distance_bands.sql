WITH x AS (SELECT concat_ws('', s.seller_state, c.customer_state) AS route,
    12742.0 * asin(CASE WHEN sqrt((pow(sin(radians(zc.lat - zs.lat) / 2), 2) + cos(radians(zs.lat)) * cos(radians(zc.lat)) * pow(sin(radians(zc.lng - zs.lng) / 2), 2))) > 1 THEN 1.0 ELSE sqrt((pow(sin(radians(zc.lat - zs.lat) / 2), 2) + cos(radians(zs.lat)) * cos(radians(zc.lat)) * pow(sin(radians(zc.lng - zs.lng) / 2), 2))) END) AS distance,
    coalesce(o.order_delivered_customer_date <= o.order_estimated_delivery_date, false) AS on_time
  FROM order_headers o JOIN order_items i ON i.order_id = o.order_id LEFT JOIN customers c ON c.customer_id = o.customer_id
  LEFT JOIN sellers s ON s.seller_id = i.seller_id
  LEFT JOIN (SELECT geolocation_zip_code_prefix AS zip, median(geolocation_lat) AS lat, median(geolocation_lng) AS lng FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1) zs ON zs.zip = s.seller_zip_code_prefix
  LEFT JOIN (SELECT geolocation_zip_code_prefix AS zip, median(geolocation_lat) AS lat, median(geolocation_lng) AS lng FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1) zc ON zc.zip = c.customer_zip_code_prefix
  WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL AND o.order_delivered_customer_date IS NOT NULL),
b AS (SELECT route, on_time, CASE WHEN distance < 100 THEN '0-100' WHEN distance < 300 THEN '100-300' WHEN distance < 600 THEN '300-600' WHEN distance < 1000 THEN '600-1000' WHEN distance < 2000 THEN '1000-2000' ELSE '2000+' END AS distance_band
      FROM x WHERE distance IS NOT NULL AND distance >= 0)
SELECT route, distance_band, count(*)::BIGINT AS rows, count(*) FILTER (WHERE on_time)::BIGINT AS on_time, 100.0::DOUBLE * count(*) FILTER (WHERE on_time) / count(*) AS otd
FROM b GROUP BY 1, 2 HAVING count(*) > 0
