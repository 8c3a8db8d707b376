WITH c AS (SELECT order_id, sum(price + freight_value) AS cost FROM order_items GROUP BY 1),
p AS (SELECT order_id, sum(payment_value) AS paid FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1),
r AS (SELECT o.order_id, coalesce(c.cost, 0)::DECIMAL(28,2) AS cost, coalesce(p.paid, 0)::DECIMAL(28,2) AS paid
      FROM order_headers o LEFT JOIN c USING (order_id) LEFT JOIN p USING (order_id) WHERE o.order_status = 'delivered')
SELECT order_id, cost, paid, (paid - cost)::DECIMAL(28,2) AS difference FROM r WHERE abs(paid - cost) > 50
ORDER BY cost DESC, order_id ASC LIMIT 10
