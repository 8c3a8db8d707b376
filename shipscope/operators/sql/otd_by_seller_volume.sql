WITH x AS (SELECT i.seller_id, pr.category, coalesce(o.order_delivered_customer_date <= o.order_estimated_delivery_date, false) AS ok FROM order_headers o JOIN order_items i USING (order_id) LEFT JOIN (SELECT p.product_id, coalesce(t.product_category_name_english, p.product_category_name) AS category,
          CAST(CAST(p.product_weight_g AS DECIMAL(20,0)) AS INTEGER) AS product_weight_g
          FROM products p LEFT JOIN category_translation t USING (product_category_name)) pr USING (product_id) WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL AND o.order_delivered_customer_date IS NOT NULL AND o.order_purchase_timestamp >= TIMESTAMP '2018-03-01' AND o.order_purchase_timestamp < TIMESTAMP '2018-04-01'),
per AS (SELECT seller_id, count(*) AS sales, 100.0::DOUBLE * count(*) FILTER (WHERE ok) / count(*) AS otd, mode() WITHIN GROUP (ORDER BY category) AS mc FROM x GROUP BY 1)
SELECT sales::BIGINT AS sales, count(*)::BIGINT AS sellers, sum(sales)::BIGINT AS total_sales, avg(otd)::DOUBLE AS avg_otd, mode() WITHIN GROUP (ORDER BY mc) AS top_category FROM per GROUP BY 1
