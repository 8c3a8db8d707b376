WITH c AS (SELECT order_id, sum(price) AS price, sum(freight_value) AS freight FROM order_items GROUP BY 1),
p AS (SELECT order_id, sum(payment_value) AS paid, max(payment_installments) AS max_installments, count(DISTINCT payment_type) AS payment_types
      FROM (SELECT DISTINCT * FROM order_payments) WHERE order_id IS NOT NULL GROUP BY 1)
SELECT o.order_id, c.price::DECIMAL(28,2) AS price, c.freight::DECIMAL(28,2) AS freight, (c.price + c.freight)::DECIMAL(28,2) AS cost,
       p.paid::DECIMAL(28,2) AS paid, p.max_installments::INTEGER AS max_installments, p.payment_types::BIGINT AS payment_types
FROM order_headers o JOIN c USING (order_id) JOIN p USING (order_id) WHERE p.paid > 0
ORDER BY price DESC, order_id ASC LIMIT 20
