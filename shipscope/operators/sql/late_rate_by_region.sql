SELECT CASE WHEN c.customer_state = 'SP' THEN 'Sao-Paulo'
            WHEN c.customer_state IN ('ES','MG','RJ') THEN 'Southeast'
            WHEN c.customer_state IN ('PR','RS','SC') THEN 'South'
            WHEN c.customer_state IN ('DF','GO','MT','MS') THEN 'Central-West'
            WHEN c.customer_state IN ('AL','BA','CE','MA','PB','PE','PI','RN','SE') THEN 'Northeast'
            WHEN c.customer_state IN ('AC','AP','AM','PA','RO','RR','TO') THEN 'North' ELSE 'Unknown' END AS region,
       count(*)::BIGINT AS rows, avg(CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1 ELSE 0 END)::DOUBLE AS late_rate
FROM order_headers o JOIN order_items i USING (order_id) LEFT JOIN customers c USING (customer_id)
WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL GROUP BY 1
