WITH last AS (SELECT max(order_purchase_timestamp) AS t FROM order_headers),
sp AS (SELECT order_id, sum(price) AS spend FROM order_items GROUP BY 1),
pu AS (SELECT o.order_id, c.customer_unique_id, o.order_purchase_timestamp AS t, sp.spend FROM order_headers o JOIN customers c USING (customer_id) JOIN sp USING (order_id)
       WHERE c.customer_unique_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL),
q AS (SELECT o.order_id, c.customer_unique_id, CAST((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) // 86400000000 AS INTEGER) AS delivery_time, o.order_delivered_customer_date AS arr
      FROM order_headers o JOIN customers c USING (customer_id), last
      WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL AND o.order_delivered_customer_date + INTERVAL 90 DAY <= last.t),
w AS (SELECT q.order_id, q.delivery_time, sum(pu.spend) AS spend
      FROM q JOIN pu ON pu.customer_unique_id = q.customer_unique_id AND pu.order_id <> q.order_id AND pu.t > q.arr AND pu.t < q.arr + INTERVAL 90 DAY
      GROUP BY 1, 2),
r AS (SELECT order_id, avg(review_score) AS s FROM (SELECT DISTINCT * FROM order_reviews) GROUP BY 1)
SELECT delivery_time, avg(r.s)::DOUBLE AS avg_score, avg(w.spend)::DOUBLE AS avg_spend, count(*)::BIGINT AS orders
FROM w JOIN r USING (order_id) GROUP BY 1
