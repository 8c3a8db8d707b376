WITH s AS (SELECT seller_id, count(*)::BIGINT AS rows, sum(CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1 ELSE 0 END)::BIGINT AS late_rows
           FROM order_headers o JOIN order_items i USING (order_id) WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_carrier_date IS NOT NULL GROUP BY 1),
p AS (SELECT *, 100.0::DOUBLE * late_rows / rows AS late_pct FROM s)
SELECT seller_id, rows, late_rows, late_pct, (SELECT quantile_cont(late_pct, 0.75) FROM p)::DOUBLE AS p75_late_pct FROM p
