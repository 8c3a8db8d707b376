SELECT nth_sale, count(*)::BIGINT AS sales, count(*) FILTER (WHERE ok)::BIGINT AS on_time, 100.0::DOUBLE * count(*) FILTER (WHERE ok) / count(*) AS otd
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY seller_id ORDER BY pur ASC NULLS LAST, order_id) AS INTEGER) AS nth_sale, coalesce(arr <= est, false) AS ok FROM (SELECT DISTINCT i.seller_id, o.order_id, o.order_purchase_timestamp AS pur, o.order_delivered_customer_date AS arr, o.order_estimated_delivery_date AS est FROM order_headers o LEFT JOIN order_items i ON i.order_id = o.order_id)) GROUP BY 1 HAVING count(*) > 700
