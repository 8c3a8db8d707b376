SELECT pr.category, concat_ws('', s.seller_state, c.customer_state) AS route, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE coalesce(o.order_delivered_customer_date <= o.order_estimated_delivery_date, false))::BIGINT AS on_time,
       100.0::DOUBLE * count(*) FILTER (WHERE coalesce(o.order_delivered_customer_date <= o.order_estimated_delivery_date, false)) / count(*) AS otd
FROM order_headers o JOIN order_items i ON i.order_id = o.order_id LEFT JOIN customers c ON c.customer_id = o.customer_id
  LEFT JOIN sellers s ON s.seller_id = i.seller_id
  LEFT JOIN (SELECT p.product_id, coalesce(t.product_category_name_english, p.product_category_name) AS category
             FROM products p LEFT JOIN category_translation t USING (product_category_name)) pr ON pr.product_id = i.product_id
WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL AND o.order_delivered_customer_date IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 0
