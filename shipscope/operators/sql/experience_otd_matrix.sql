SELECT CAST(date_trunc('month', pur) AS DATE) AS month, count(*)::BIGINT AS sales, CASE WHEN count(*) FILTER (WHERE nth_sale BETWEEN 1 AND 1) >= 20 THEN 100.0::DOUBLE * count(*) FILTER (WHERE nth_sale BETWEEN 1 AND 1 AND ok) / count(*) FILTER (WHERE nth_sale BETWEEN 1 AND 1) END AS otd_1, CASE WHEN count(*) FILTER (WHERE nth_sale BETWEEN 2 AND 4) >= 20 THEN 100.0::DOUBLE * count(*) FILTER (WHERE nth_sale BETWEEN 2 AND 4 AND ok) / count(*) FILTER (WHERE nth_sale BETWEEN 2 AND 4) END AS otd_2_4, CASE WHEN count(*) FILTER (WHERE nth_sale BETWEEN 5 AND 8) >= 20 THEN 100.0::DOUBLE * count(*) FILTER (WHERE nth_sale BETWEEN 5 AND 8 AND ok) / count(*) FILTER (WHERE nth_sale BETWEEN 5 AND 8) END AS otd_5_8, CASE WHEN count(*) FILTER (WHERE nth_sale BETWEEN 9 AND 15) >= 20 THEN 100.0::DOUBLE * count(*) FILTER (WHERE nth_sale BETWEEN 9 AND 15 AND ok) / count(*) FILTER (WHERE nth_sale BETWEEN 9 AND 15) END AS otd_9_15, CASE WHEN count(*) FILTER (WHERE nth_sale BETWEEN 16 AND 25) >= 20 THEN 100.0::DOUBLE * count(*) FILTER (WHERE nth_sale BETWEEN 16 AND 25 AND ok) / count(*) FILTER (WHERE nth_sale BETWEEN 16 AND 25) END AS otd_16_25, CASE WHEN count(*) FILTER (WHERE nth_sale BETWEEN 26 AND 50) >= 20 THEN 100.0::DOUBLE * count(*) FILTER (WHERE nth_sale BETWEEN 26 AND 50 AND ok) / count(*) FILTER (WHERE nth_sale BETWEEN 26 AND 50) END AS otd_26_50, CASE WHEN count(*) FILTER (WHERE nth_sale >= 51) >= 20 THEN 100.0::DOUBLE * count(*) FILTER (WHERE nth_sale >= 51 AND ok) / count(*) FILTER (WHERE nth_sale >= 51) END AS otd_over_50 FROM (SELECT *, CAST(row_number() OVER (PARTITION BY seller_id ORDER BY pur ASC NULLS LAST, order_id) AS INTEGER) AS nth_sale, coalesce(arr <= est, false) AS ok FROM (SELECT DISTINCT i.seller_id, o.order_id, o.order_purchase_timestamp AS pur, o.order_delivered_customer_date AS arr, o.order_estimated_delivery_date AS est FROM order_headers o LEFT JOIN order_items i ON i.order_id = o.order_id)) GROUP BY 1 HAVING count(*) > 50
