SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month, count(*)::BIGINT AS items
FROM order_items i JOIN order_headers o USING (order_id) JOIN (SELECT p.product_id, coalesce(t.product_category_name_english, p.product_category_name) AS category,
          CAST(CAST(p.product_weight_g AS DECIMAL(20,0)) AS INTEGER) AS product_weight_g
          FROM products p LEFT JOIN category_translation t USING (product_category_name)) c USING (product_id)
WHERE c.category = 'sports_leisure' GROUP BY 1
