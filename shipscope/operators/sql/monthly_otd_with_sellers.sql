SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, count(*)::BIGINT AS rows, count(DISTINCT i.seller_id)::BIGINT AS sellers,
       count(*) FILTER (WHERE coalesce(order_delivered_customer_date <= order_estimated_delivery_date, false))::BIGINT AS on_time,
       100.0::DOUBLE * count(*) FILTER (WHERE coalesce(order_delivered_customer_date <= order_estimated_delivery_date, false)) / count(*) AS otd
FROM order_headers o JOIN order_items i USING (order_id)
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
GROUP BY 1 HAVING count(*) > 50
