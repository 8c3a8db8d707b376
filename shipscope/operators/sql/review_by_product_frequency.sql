WITH p AS (SELECT product_id, count(*) AS rows, avg(review_score) AS product_score FROM order_items i LEFT JOIN (SELECT DISTINCT * FROM order_reviews) r USING (order_id) GROUP BY 1)
SELECT rows::BIGINT AS rows, count(*)::BIGINT AS products, avg(product_score)::DOUBLE AS avg_score FROM p GROUP BY 1
