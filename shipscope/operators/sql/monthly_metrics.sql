SELECT * FROM (SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month, count(*)::BIGINT AS rows, avg(pr.product_weight_g::DOUBLE) AS weight, avg((12742.0 * asin(CASE WHEN sqrt((pow(sin(radians(zc.lat - zs.lat) / 2), 2) + cos(radians(zs.lat)) * cos(radians(zc.lat)) * pow(sin(radians(zc.lng - zs.lng) / 2), 2))) > 1 THEN 1.0 ELSE sqrt((pow(sin(radians(zc.lat - zs.lat) / 2), 2) + cos(radians(zs.lat)) * cos(radians(zc.lat)) * pow(sin(radians(zc.lng - zs.lng) / 2), 2))) END))) AS distance, avg(i.price::DOUBLE) AS price,
   avg(CAST((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_estimated_delivery_date)) // 86400000000 AS INTEGER))::DOUBLE AS delay, avg(i.freight_value::DOUBLE) AS freight, avg(((epoch_us(o.order_estimated_delivery_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0)) AS estimate_length, avg(CAST((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) // 86400000000 AS INTEGER))::DOUBLE AS delivery_time, avg(CASE WHEN o.order_delivered_customer_date > o.order_estimated_delivery_date THEN 1 ELSE 0 END)::DOUBLE AS late
   FROM order_headers o LEFT JOIN customers c ON c.customer_id = o.customer_id
  LEFT JOIN order_items i ON i.order_id = o.order_id
  LEFT JOIN (SELECT p.product_id, coalesce(t.product_category_name_english, p.product_category_name) AS category,
          CAST(CAST(p.product_weight_g AS DECIMAL(20,0)) AS INTEGER) AS product_weight_g
          FROM products p LEFT JOIN category_translation t USING (product_category_name)) pr ON pr.product_id = i.product_id
  LEFT JOIN sellers s ON s.seller_id = i.seller_id
  LEFT JOIN (SELECT geolocation_zip_code_prefix AS zip, median(geolocation_lat) AS lat, median(geolocation_lng) AS lng FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1) zs ON zs.zip = s.seller_zip_code_prefix
  LEFT JOIN (SELECT geolocation_zip_code_prefix AS zip, median(geolocation_lat) AS lat, median(geolocation_lng) AS lng FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1) zc ON zc.zip = c.customer_zip_code_prefix WHERE o.order_purchase_timestamp IS NOT NULL AND o.order_delivered_carrier_date IS NOT NULL AND i.order_item_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 50)
