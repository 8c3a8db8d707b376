WITH p AS (SELECT product_id, count(*) AS rows, avg(review_score) AS product_score FROM order_items i LEFT JOIN (SELECT DISTINCT * FROM order_reviews) r USING (order_id) GROUP BY 1),
c AS (SELECT rows, count(*) AS products, avg(product_score) AS avg_score FROM p GROUP BY 1),
b AS (SELECT *, CASE WHEN rows > 0 AND rows <= 1 THEN 1 WHEN rows > 1 AND rows <= 5 THEN 5 WHEN rows > 5 AND rows <= 10 THEN 10 WHEN rows > 10 AND rows <= 50 THEN 50 WHEN rows > 50 AND rows <= 100 THEN 100 WHEN rows > 100 AND rows <= 500 THEN 500 END AS bucket_upper FROM c)
SELECT CAST(bucket_upper AS INTEGER) AS bucket_upper, sum(products)::BIGINT AS products, avg(avg_score)::DOUBLE AS avg_score FROM b WHERE bucket_upper IS NOT NULL GROUP BY 1
