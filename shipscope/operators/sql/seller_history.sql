WITH top AS (SELECT seller_id FROM order_items WHERE seller_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, seller_id LIMIT 1)
SELECT o.order_id, i.order_item_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at, o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date, i.price, CAST((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_estimated_delivery_date)) // 86400000000 AS INTEGER) AS delay_time, pr.category
FROM order_headers o JOIN order_items i USING (order_id) LEFT JOIN (SELECT p.product_id, coalesce(t.product_category_name_english, p.product_category_name) AS category,
          CAST(CAST(p.product_weight_g AS DECIMAL(20,0)) AS INTEGER) AS product_weight_g
          FROM products p LEFT JOIN category_translation t USING (product_category_name)) pr USING (product_id) WHERE i.seller_id = (SELECT seller_id FROM top)
