WITH s AS (SELECT i.*, o.order_purchase_timestamp AS bought, o.order_delivered_carrier_date AS handed,
                  o.order_delivered_customer_date > o.order_estimated_delivery_date AS late, p.product_weight_g AS weight,
                  coalesce(c.product_category_name_english, p.product_category_name) AS category
           FROM order_items i JOIN order_headers o USING (order_id) LEFT JOIN products p USING (product_id)
           LEFT JOIN category_translation c USING (product_category_name)),
m AS (SELECT seller_id, date_trunc('month', bought)::DATE AS month, count(DISTINCT order_id) AS n FROM s WHERE bought IS NOT NULL GROUP BY 1, 2),
b AS (SELECT seller_id, month FROM m QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY n DESC, month) = 1),
k AS (SELECT order_id FROM s GROUP BY 1 HAVING count(DISTINCT seller_id) > 1)
SELECT e.seller_id, e.seller_state, e.seller_city, count(s.order_id) AS items, count(DISTINCT s.order_id) AS orders, any_value(b.month) AS main_month,
       avg(s.price)::DOUBLE AS avg_price, avg(s.freight_value)::DOUBLE AS avg_freight, avg(s.weight)::DOUBLE AS avg_weight,
       count(DISTINCT s.category) AS categories,
       100.0::DOUBLE * count(*) FILTER (s.late AND s.bought IS NOT NULL AND s.handed IS NOT NULL)
           / nullif(count(*) FILTER (s.bought IS NOT NULL AND s.handed IS NOT NULL), 0) AS late_pct,
       100.0::DOUBLE * count(DISTINCT k.order_id) / nullif(count(DISTINCT s.order_id), 0) AS multi_seller_pct
FROM sellers e LEFT JOIN s USING (seller_id) LEFT JOIN b USING (seller_id) LEFT JOIN k ON k.order_id = s.order_id GROUP BY 1, 2, 3
