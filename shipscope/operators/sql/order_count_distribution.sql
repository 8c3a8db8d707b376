WITH p AS (SELECT c.customer_unique_id, count(*) AS orders FROM order_headers o JOIN customers c USING (customer_id) WHERE c.customer_unique_id IS NOT NULL GROUP BY 1),
d AS (SELECT orders, count(*) AS people FROM p GROUP BY 1)
SELECT orders::BIGINT AS orders, people::BIGINT AS people, (people / lag(people) OVER (ORDER BY orders))::DOUBLE AS ratio_to_previous FROM d
