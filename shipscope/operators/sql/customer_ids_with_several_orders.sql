SELECT customer_id, count(DISTINCT order_id)::BIGINT AS orders FROM order_headers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT order_id) > 1
