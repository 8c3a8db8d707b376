SELECT c.category, count(*)::BIGINT AS rows, avg(CAST((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) // 86400000000 AS INTEGER))::DOUBLE AS avg_delivery_time
FROM order_headers o JOIN order_items i USING (order_id) LEFT JOIN (SELECT p.product_id, coalesce(t.product_category_name_english, p.product_category_name) AS category,
          CAST(CAST(p.product_weight_g AS DECIMAL(20,0)) AS INTEGER) AS product_weight_g
          FROM products p LEFT JOIN category_translation t USING (product_category_name)) c USING (product_id) GROUP BY 1
