SELECT 'order_headers.customer_id' AS relationship, count(*)::BIGINT AS child_rows, count(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS null_refs, count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL))::BIGINT AS orphan_rows FROM order_headers
UNION ALL
SELECT 'order_items.order_id' AS relationship, count(*)::BIGINT AS child_rows, count(*) FILTER (WHERE order_id IS NULL)::BIGINT AS null_refs, count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL))::BIGINT AS orphan_rows FROM order_items
UNION ALL
SELECT 'order_payments.order_id' AS relationship, count(*)::BIGINT AS child_rows, count(*) FILTER (WHERE order_id IS NULL)::BIGINT AS null_refs, count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL))::BIGINT AS orphan_rows FROM order_payments
UNION ALL
SELECT 'order_reviews.order_id' AS relationship, count(*)::BIGINT AS child_rows, count(*) FILTER (WHERE order_id IS NULL)::BIGINT AS null_refs, count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL))::BIGINT AS orphan_rows FROM order_reviews
UNION ALL
SELECT 'order_items.product_id' AS relationship, count(*)::BIGINT AS child_rows, count(*) FILTER (WHERE product_id IS NULL)::BIGINT AS null_refs, count(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL))::BIGINT AS orphan_rows FROM order_items
UNION ALL
SELECT 'order_items.seller_id' AS relationship, count(*)::BIGINT AS child_rows, count(*) FILTER (WHERE seller_id IS NULL)::BIGINT AS null_refs, count(*) FILTER (WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL))::BIGINT AS orphan_rows FROM order_items
UNION ALL
SELECT 'customers.customer_zip_code_prefix' AS relationship, count(*)::BIGINT AS child_rows, count(*) FILTER (WHERE customer_zip_code_prefix IS NULL)::BIGINT AS null_refs, count(*) FILTER (WHERE customer_zip_code_prefix IS NOT NULL AND customer_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL))::BIGINT AS orphan_rows FROM customers
UNION ALL
SELECT 'sellers.seller_zip_code_prefix' AS relationship, count(*)::BIGINT AS child_rows, count(*) FILTER (WHERE seller_zip_code_prefix IS NULL)::BIGINT AS null_refs, count(*) FILTER (WHERE seller_zip_code_prefix IS NOT NULL AND seller_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL))::BIGINT AS orphan_rows FROM sellers
UNION ALL
SELECT 'products.product_category_name' AS relationship, count(*)::BIGINT AS child_rows, count(*) FILTER (WHERE product_category_name IS NULL)::BIGINT AS null_refs, count(*) FILTER (WHERE product_category_name IS NOT NULL AND product_category_name NOT IN (SELECT product_category_name FROM category_translation WHERE product_category_name IS NOT NULL))::BIGINT AS orphan_rows FROM products
