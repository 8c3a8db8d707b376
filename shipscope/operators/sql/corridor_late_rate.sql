WITH r AS (
  SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month, CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1 ELSE 0 END AS late,
    CASE WHEN s.seller_state <> 'SP' AND c.customer_state <> 'SP' THEN 'other_to_other'
         WHEN s.seller_state = 'SP' AND c.customer_state <> 'SP' THEN 'hub_to_other'
         WHEN s.seller_state <> 'SP' AND c.customer_state = 'SP' THEN 'other_to_hub' END AS corridor
  FROM order_headers o JOIN order_items i USING (order_id) LEFT JOIN customers c USING (customer_id) LEFT JOIN sellers s ON s.seller_id = i.seller_id
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL AND s.seller_state IS NOT NULL AND c.customer_state IS NOT NULL)
SELECT corridor, month, count(*)::BIGINT AS rows, avg(late)::DOUBLE AS late_rate FROM r WHERE corridor IS NOT NULL GROUP BY 1, 2
