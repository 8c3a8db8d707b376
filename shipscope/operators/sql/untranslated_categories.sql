SELECT product_category_name, count(*)::BIGINT AS products FROM products p
WHERE NOT EXISTS (SELECT 1 FROM category_translation t WHERE t.product_category_name = p.product_category_name)
GROUP BY 1
