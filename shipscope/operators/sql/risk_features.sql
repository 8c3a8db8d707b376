WITH per AS (SELECT i.order_id, count(DISTINCT i.seller_id) AS usc, count(DISTINCT i.product_id) AS pc, sum(pr.product_weight_g) AS tw
             FROM order_items i LEFT JOIN (SELECT p.product_id, coalesce(t.product_category_name_english, p.product_category_name) AS category,
          CAST(CAST(p.product_weight_g AS DECIMAL(20,0)) AS INTEGER) AS product_weight_g
          FROM products p LEFT JOIN category_translation t USING (product_category_name)) pr USING (product_id) GROUP BY 1)
SELECT o.order_id, i.order_item_id, c.customer_id, c.customer_unique_id, CAST((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_estimated_delivery_date)) // 86400000000 AS INTEGER) AS delay_time,
  coalesce(per.usc, 0)::BIGINT AS unique_seller_count, CAST((epoch_us(i.shipping_limit_date) - epoch_us(o.order_purchase_timestamp)) // 86400000000 AS INTEGER) AS delivery_time_buffer,
  coalesce(per.pc, 0)::BIGINT AS product_count, per.tw::BIGINT AS total_order_weight, s.seller_state, c.customer_state,
  concat_ws('', s.seller_state, c.customer_state) AS route, CAST((epoch_us(o.order_estimated_delivery_date) - epoch_us(o.order_purchase_timestamp)) // 86400000000 AS INTEGER) AS estimate_length, i.freight_value, pr.product_weight_g, i.price,
  (12742.0 * asin(CASE WHEN sqrt((pow(sin(radians(zc.lat - zs.lat) / 2), 2) + cos(radians(zs.lat)) * cos(radians(zc.lat)) * pow(sin(radians(zc.lng - zs.lng) / 2), 2))) > 1 THEN 1.0 ELSE sqrt((pow(sin(radians(zc.lat - zs.lat) / 2), 2) + cos(radians(zs.lat)) * cos(radians(zc.lat)) * pow(sin(radians(zc.lng - zs.lng) / 2), 2))) END)) AS distance, pr.category, CASE WHEN o.order_delivered_customer_date > o.order_estimated_delivery_date THEN 1 ELSE 0 END AS late,
  CASE WHEN s.seller_state = c.customer_state THEN 1 ELSE 0 END AS same_state, CASE WHEN s.seller_city = c.customer_city THEN 1 ELSE 0 END AS same_city
FROM order_headers o LEFT JOIN customers c ON c.customer_id = o.customer_id
  LEFT JOIN order_items i ON i.order_id = o.order_id
  LEFT JOIN (SELECT p.product_id, coalesce(t.product_category_name_english, p.product_category_name) AS category,
          CAST(CAST(p.product_weight_g AS DECIMAL(20,0)) AS INTEGER) AS product_weight_g
          FROM products p LEFT JOIN category_translation t USING (product_category_name)) pr ON pr.product_id = i.product_id
  LEFT JOIN sellers s ON s.seller_id = i.seller_id
  LEFT JOIN (SELECT geolocation_zip_code_prefix AS zip, median(geolocation_lat) AS lat, median(geolocation_lng) AS lng FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1) zs ON zs.zip = s.seller_zip_code_prefix
  LEFT JOIN (SELECT geolocation_zip_code_prefix AS zip, median(geolocation_lat) AS lat, median(geolocation_lng) AS lng FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1) zc ON zc.zip = c.customer_zip_code_prefix LEFT JOIN per ON per.order_id = o.order_id
WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL AND o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL
