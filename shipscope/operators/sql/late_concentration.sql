WITH s AS (SELECT seller_id, count(*) AS rows, sum(CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1 ELSE 0 END) AS late_rows
           FROM order_headers o JOIN order_items i USING (order_id) WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_carrier_date IS NOT NULL GROUP BY 1),
p AS (SELECT *, 100.0::DOUBLE * late_rows / rows AS late_pct FROM s)
SELECT count(*) FILTER (WHERE late_pct > 10)::BIGINT AS sellers_above,
       coalesce(sum(late_rows) FILTER (WHERE late_pct > 10), 0)::BIGINT AS late_from_above,
       coalesce(sum(late_rows), 0)::BIGINT AS late_total,
       100.0::DOUBLE * coalesce(sum(late_rows) FILTER (WHERE late_pct > 10), 0) / nullif(sum(late_rows), 0) AS share_pct
FROM p
