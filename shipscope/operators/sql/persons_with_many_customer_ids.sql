WITH m AS (SELECT customer_unique_id, count(DISTINCT customer_id) AS customer_ids FROM customers WHERE customer_unique_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT customer_id) > 1)
SELECT c.customer_unique_id, c.customer_id, c.customer_zip_code_prefix, m.customer_ids::BIGINT AS customer_ids FROM customers c JOIN m USING (customer_unique_id)
