SELECT 'customers' AS table_name, 'customer_id' AS key_columns, coalesce(CAST(customer_id AS VARCHAR), '') AS key_value, count(*)::BIGINT AS occurrences FROM customers GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'order_headers' AS table_name, 'order_id' AS key_columns, coalesce(CAST(order_id AS VARCHAR), '') AS key_value, count(*)::BIGINT AS occurrences FROM order_headers GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'order_items' AS table_name, 'order_id,order_item_id' AS key_columns, coalesce(CAST(order_id AS VARCHAR), '') || '|' || coalesce(CAST(order_item_id AS VARCHAR), '') AS key_value, count(*)::BIGINT AS occurrences FROM order_items GROUP BY order_id, order_item_id HAVING count(*) > 1
UNION ALL
SELECT 'order_payments' AS table_name, 'order_id,payment_sequential' AS key_columns, coalesce(CAST(order_id AS VARCHAR), '') || '|' || coalesce(CAST(payment_sequential AS VARCHAR), '') AS key_value, count(*)::BIGINT AS occurrences FROM order_payments GROUP BY order_id, payment_sequential HAVING count(*) > 1
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_id' AS key_columns, coalesce(CAST(review_id AS VARCHAR), '') AS key_value, count(*)::BIGINT AS occurrences FROM order_reviews GROUP BY review_id HAVING count(*) > 1
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_id,order_id' AS key_columns, coalesce(CAST(review_id AS VARCHAR), '') || '|' || coalesce(CAST(order_id AS VARCHAR), '') AS key_value, count(*)::BIGINT AS occurrences FROM order_reviews GROUP BY review_id, order_id HAVING count(*) > 1
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS key_columns, coalesce(CAST(product_id AS VARCHAR), '') AS key_value, count(*)::BIGINT AS occurrences FROM products GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS key_columns, coalesce(CAST(seller_id AS VARCHAR), '') AS key_value, count(*)::BIGINT AS occurrences FROM sellers GROUP BY seller_id HAVING count(*) > 1
UNION ALL
SELECT 'category_translation' AS table_name, 'product_category_name' AS key_columns, coalesce(CAST(product_category_name AS VARCHAR), '') AS key_value, count(*)::BIGINT AS occurrences FROM category_translation GROUP BY product_category_name HAVING count(*) > 1
