SELECT 'customers' AS table_name, count(*)::BIGINT AS rows, (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)))::BIGINT AS duplicate_rows FROM customers
UNION ALL
SELECT 'order_headers' AS table_name, count(*)::BIGINT AS rows, (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_headers)))::BIGINT AS duplicate_rows FROM order_headers
UNION ALL
SELECT 'order_items' AS table_name, count(*)::BIGINT AS rows, (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)))::BIGINT AS duplicate_rows FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, count(*)::BIGINT AS rows, (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)))::BIGINT AS duplicate_rows FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, count(*)::BIGINT AS rows, (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)))::BIGINT AS duplicate_rows FROM order_reviews
UNION ALL
SELECT 'products' AS table_name, count(*)::BIGINT AS rows, (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)))::BIGINT AS duplicate_rows FROM products
UNION ALL
SELECT 'sellers' AS table_name, count(*)::BIGINT AS rows, (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers)))::BIGINT AS duplicate_rows FROM sellers
UNION ALL
SELECT 'geolocation' AS table_name, count(*)::BIGINT AS rows, (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM geolocation)))::BIGINT AS duplicate_rows FROM geolocation
UNION ALL
SELECT 'category_translation' AS table_name, count(*)::BIGINT AS rows, (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM category_translation)))::BIGINT AS duplicate_rows FROM category_translation
