WITH t AS (SELECT * FROM category_translation UNION ALL SELECT * FROM (VALUES ('portateis_cozinha_e_preparadores_de_alimentos', 'portable_kitchen_and_food_preparators'), ('pc_gamer', 'pc_gamer')) v(a, b)
           WHERE a NOT IN (SELECT product_category_name FROM category_translation WHERE product_category_name IS NOT NULL))
SELECT p.product_id, coalesce(t.product_category_name_english, p.product_category_name) AS product_category_name,
  CAST(CAST(product_name_lenght AS DECIMAL(20,0)) AS INTEGER) AS product_name_length, CAST(CAST(product_description_lenght AS DECIMAL(20,0)) AS INTEGER) AS product_description_length,
  CAST(CAST(product_photos_qty AS DECIMAL(20,0)) AS INTEGER) AS product_photos_qty, CAST(CAST(product_weight_g AS DECIMAL(20,0)) AS INTEGER) AS product_weight_g,
  CAST(CAST(product_length_cm AS DECIMAL(20,0)) AS INTEGER) AS product_length_cm, CAST(CAST(product_height_cm AS DECIMAL(20,0)) AS INTEGER) AS product_height_cm,
  CAST(CAST(product_width_cm AS DECIMAL(20,0)) AS INTEGER) AS product_width_cm
FROM products p LEFT JOIN t USING (product_category_name)
