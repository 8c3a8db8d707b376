WITH r AS (SELECT review_id, order_id, min(review_creation_date) AS review_creation_date FROM order_reviews GROUP BY 1, 2),
rp AS (SELECT r.*, c.customer_unique_id FROM r LEFT JOIN order_headers o ON o.order_id = r.order_id LEFT JOIN customers c ON c.customer_id = o.customer_id),
pu AS (SELECT c.customer_unique_id, o.order_purchase_timestamp AS t FROM order_headers o JOIN customers c USING (customer_id) WHERE c.customer_unique_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL)
SELECT rp.review_id, rp.order_id, rp.customer_unique_id, rp.review_creation_date,
  (SELECT min(pu.t) FROM pu WHERE pu.customer_unique_id = rp.customer_unique_id AND pu.t > rp.review_creation_date) AS next_purchase
FROM rp
