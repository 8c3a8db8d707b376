WITH c AS (SELECT DISTINCT customer_unique_id, customer_id FROM customers WHERE customer_unique_id IS NOT NULL AND customer_id IS NOT NULL)
SELECT a.customer_unique_id, a.customer_id, b.customer_id AS other_customer_id FROM c a JOIN c b ON a.customer_unique_id = b.customer_unique_id AND a.customer_id <> b.customer_id
