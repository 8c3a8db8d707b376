SELECT CASE WHEN (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) < 86400000000 THEN '1 days' WHEN (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) < 259200000000 THEN '1-3 days' WHEN (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) < 604800000000 THEN '3-7 days' WHEN (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) < 1209600000000 THEN '7-14 days' ELSE '14+ days' END AS bucket, count(*)::BIGINT AS rows, median(c.product_weight_g)::DOUBLE AS median_weight
FROM order_headers o JOIN order_items i USING (order_id) LEFT JOIN (SELECT p.product_id, coalesce(t.product_category_name_english, p.product_category_name) AS category,
          CAST(CAST(p.product_weight_g AS DECIMAL(20,0)) AS INTEGER) AS product_weight_g
          FROM products p LEFT JOIN category_translation t USING (product_category_name)) c USING (product_id) GROUP BY 1 HAVING count(*) > 50
