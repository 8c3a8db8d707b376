SELECT concat_ws('', s.seller_state, c.customer_state) AS route, count(*)::BIGINT AS rows, count(*) FILTER (WHERE coalesce(o.order_delivered_customer_date <= o.order_estimated_delivery_date, false))::BIGINT AS on_time, 100.0::DOUBLE * count(*) FILTER (WHERE coalesce(o.order_delivered_customer_date <= o.order_estimated_delivery_date, false)) / count(*) AS otd FROM order_headers o JOIN order_items i ON i.order_id = o.order_id LEFT JOIN customers c ON c.customer_id = o.customer_id
  LEFT JOIN sellers s ON s.seller_id = i.seller_id LEFT JOIN (SELECT geolocation_zip_code_prefix AS zip, median(geolocation_lat) AS lat, median(geolocation_lng) AS lng FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1) zs ON zs.zip = s.seller_zip_code_prefix LEFT JOIN (SELECT geolocation_zip_code_prefix AS zip, median(geolocation_lat) AS lat, median(geolocation_lng) AS lng FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1) zc ON zc.zip = c.customer_zip_code_prefix WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL AND o.order_delivered_customer_date IS NOT NULL AND o.order_purchase_timestamp >= TIMESTAMP '2018-03-01' AND o.order_purchase_timestamp < TIMESTAMP '2018-04-01' GROUP BY 1 HAVING count(*) > 40
