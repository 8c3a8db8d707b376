WITH s AS (SELECT CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 'late' ELSE 'on-time' END AS status FROM order_headers WHERE order_status = 'delivered')
SELECT status, count(*)::BIGINT AS orders,
       round(100.0 * count(*) / sum(count(*)) OVER (), 2)::DOUBLE AS pct
FROM s GROUP BY 1
