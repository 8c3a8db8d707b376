WITH x AS (SELECT s.seller_state, co.cohort FROM order_headers o JOIN order_items i USING (order_id) LEFT JOIN sellers s ON s.seller_id = i.seller_id
           LEFT JOIN (SELECT seller_id, CASE WHEN 100.0::DOUBLE * sum(CASE WHEN o.order_delivered_customer_date > o.order_estimated_delivery_date THEN 1 ELSE 0 END) / count(*) > 10 THEN 'high_late' ELSE 'other' END AS cohort
   FROM order_headers o JOIN order_items i USING (order_id) WHERE o.order_purchase_timestamp IS NOT NULL AND o.order_delivered_carrier_date IS NOT NULL GROUP BY 1) co ON co.seller_id IS NOT DISTINCT FROM i.seller_id WHERE o.order_purchase_timestamp IS NOT NULL AND o.order_delivered_carrier_date IS NOT NULL),
t AS (SELECT count(*) FILTER (WHERE cohort = 'high_late') AS th, count(*) FILTER (WHERE cohort <> 'high_late' OR cohort IS NULL) AS tot FROM x),
p AS (SELECT seller_state, coalesce(100.0::DOUBLE * count(*) FILTER (WHERE cohort = 'high_late') / nullif((SELECT th FROM t), 0), 0) AS high_late_pct,
        coalesce(100.0::DOUBLE * count(*) FILTER (WHERE cohort <> 'high_late' OR cohort IS NULL) / nullif((SELECT tot FROM t), 0), 0) AS other_pct FROM x GROUP BY 1)
SELECT seller_state, high_late_pct, other_pct, high_late_pct - other_pct AS difference FROM p
