SELECT o.order_id, i.order_item_id, c.customer_state, zc.lat::DOUBLE AS latitude, zc.lng::DOUBLE AS longitude, o.order_purchase_timestamp AS order_purchase_timestamp, CASE WHEN o.order_delivered_customer_date > o.order_estimated_delivery_date THEN 1 ELSE 0 END AS late
FROM order_headers o JOIN order_items i ON i.order_id = o.order_id LEFT JOIN customers c ON c.customer_id = o.customer_id
  LEFT JOIN sellers s ON s.seller_id = i.seller_id LEFT JOIN (SELECT geolocation_zip_code_prefix AS zip, median(geolocation_lat) AS lat, median(geolocation_lng) AS lng FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1) zs ON zs.zip = s.seller_zip_code_prefix LEFT JOIN (SELECT geolocation_zip_code_prefix AS zip, median(geolocation_lat) AS lat, median(geolocation_lng) AS lng FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1) zc ON zc.zip = c.customer_zip_code_prefix WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL AND o.order_delivered_customer_date IS NOT NULL AND s.seller_state = 'SP'
