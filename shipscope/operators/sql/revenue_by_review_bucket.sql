WITH p AS (SELECT product_id, count(review_score) AS rr, avg(review_score) AS ms FROM order_items i LEFT JOIN (SELECT DISTINCT * FROM order_reviews) r USING (order_id) GROUP BY 1 HAVING count(review_score) > 10),
sales AS (SELECT product_id, count(*) AS sales FROM order_items GROUP BY 1),
paid AS (SELECT order_id, sum(payment_value) AS paid FROM (SELECT DISTINCT * FROM order_payments) WHERE order_id IS NOT NULL GROUP BY 1),
rev AS (SELECT po.product_id, sum(coalesce(paid.paid, 0)) AS revenue FROM (SELECT DISTINCT product_id, order_id FROM order_items) po LEFT JOIN paid USING (order_id) GROUP BY 1),
b AS (SELECT *, CASE WHEN ms >= 1 AND ms < 2 THEN '1-2' WHEN ms >= 2 AND ms < 3 THEN '2-3' WHEN ms >= 3 AND ms < 4 THEN '3-4' WHEN ms >= 4 AND ms <= 5 THEN '4-5' END AS score_bucket
      FROM p JOIN sales USING (product_id) JOIN rev USING (product_id))
SELECT score_bucket, sum(sales)::BIGINT AS sales, count(*)::BIGINT AS products, (sum(revenue)::DOUBLE / count(revenue)) AS avg_revenue FROM b WHERE score_bucket IS NOT NULL GROUP BY 1
