WITH sp AS (SELECT order_id, sum(price) AS spend FROM order_items GROUP BY 1),
inst AS (SELECT c.customer_unique_id, o.order_purchase_timestamp AS order_purchase_timestamp, sum(sp.spend)::DECIMAL(28,2) AS spend
         FROM order_headers o JOIN customers c USING (customer_id) JOIN sp USING (order_id)
         WHERE c.customer_unique_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL GROUP BY 1, 2),
n AS (SELECT *, lead(order_purchase_timestamp) OVER w AS next_purchase_timestamp, lead(spend) OVER w AS next_spend
      FROM inst WINDOW w AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp))
SELECT * FROM n WHERE next_purchase_timestamp IS NOT NULL
