SELECT c.customer_state, count(DISTINCT c.customer_id)::BIGINT AS customer_ids, count(DISTINCT o.order_id)::BIGINT AS orders,
       (sum(p.payment_value)::DOUBLE / nullif(count(p.payment_value), 0)) AS avg_payment
FROM customers c LEFT JOIN order_headers o USING (customer_id) LEFT JOIN (SELECT DISTINCT * FROM order_payments) p ON p.order_id = o.order_id
GROUP BY 1
