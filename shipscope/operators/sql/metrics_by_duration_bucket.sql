WITH h AS (SELECT CAST((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) // 86400000000 AS INTEGER) AS delivery_time,
    CAST(floor((epoch_us(o.order_delivered_carrier_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0) AS INTEGER) AS seller_days,
    i.freight_value::DOUBLE AS freight, i.price::DOUBLE AS price, pr.product_weight_g::DOUBLE AS weight,
    12742.0 * asin(CASE WHEN sqrt((pow(sin(radians(zc.lat - zs.lat) / 2), 2) + cos(radians(zs.lat)) * cos(radians(zc.lat)) * pow(sin(radians(zc.lng - zs.lng) / 2), 2))) > 1 THEN 1.0 ELSE sqrt((pow(sin(radians(zc.lat - zs.lat) / 2), 2) + cos(radians(zs.lat)) * cos(radians(zc.lat)) * pow(sin(radians(zc.lng - zs.lng) / 2), 2))) END) AS distance
  FROM order_headers o LEFT JOIN customers c ON c.customer_id = o.customer_id
  JOIN order_items i ON i.order_id = o.order_id
  LEFT JOIN (SELECT p.product_id, CAST(CAST(p.product_weight_g AS DECIMAL(20,0)) AS INTEGER) AS product_weight_g FROM products p) pr ON pr.product_id = i.product_id
  LEFT JOIN sellers s ON s.seller_id = i.seller_id
  LEFT JOIN (SELECT geolocation_zip_code_prefix AS zip, median(geolocation_lat) AS lat, median(geolocation_lng) AS lng FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1) zs ON zs.zip = s.seller_zip_code_prefix
  LEFT JOIN (SELECT geolocation_zip_code_prefix AS zip, median(geolocation_lat) AS lat, median(geolocation_lng) AS lng FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1) zc ON zc.zip = c.customer_zip_code_prefix
  WHERE o.order_purchase_timestamp IS NOT NULL AND o.order_delivered_carrier_date IS NOT NULL),
e AS (SELECT * FROM (VALUES ('delivery_time', 0, 5), ('delivery_time', 5, 10), ('delivery_time', 10, 20), ('delivery_time', 20, 30), ('delivery_time', 30, 50), ('delivery_time', 50, 100), ('delivery_time', 100, 150),
                            ('seller_days', 0, 2), ('seller_days', 2, 5), ('seller_days', 5, 10), ('seller_days', 10, 20), ('seller_days', 20, 50)) AS t(duration, lower, upper)),
l AS (SELECT 'delivery_time' AS duration, delivery_time AS days, freight, price, distance, weight FROM h
      UNION ALL SELECT 'seller_days', seller_days, freight, price, distance, weight FROM h)
SELECT l.duration, e.lower::INTEGER AS lower, e.upper::INTEGER AS upper, count(*)::BIGINT AS rows, avg(freight) AS avg_freight, avg(price) AS avg_price, avg(distance) AS avg_distance, avg(weight) AS avg_weight
FROM l JOIN e ON e.duration = l.duration AND l.days > e.lower AND l.days <= e.upper GROUP BY 1, 2, 3
