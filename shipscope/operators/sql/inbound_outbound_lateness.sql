WITH x AS (SELECT s.seller_state AS ss, c.customer_state AS cs, CASE WHEN o.order_delivered_customer_date > o.order_estimated_delivery_date THEN 1 ELSE 0 END AS late FROM order_headers o LEFT JOIN order_items i ON i.order_id = o.order_id LEFT JOIN customers c ON c.customer_id = o.customer_id LEFT JOIN sellers s ON s.seller_id = i.seller_id WHERE o.order_purchase_timestamp >= TIMESTAMP '2018-03-01' AND o.order_purchase_timestamp < TIMESTAMP '2018-04-01'),
l AS (SELECT concat_ws('', ss, '_OUTBOUND') AS label, cs AS cp, late FROM x UNION ALL SELECT concat_ws('', cs, '_INBOUND'), ss, late FROM x)
SELECT label, count(*)::BIGINT AS rows, avg(late)::DOUBLE AS late_rate,
  mode() WITHIN GROUP (ORDER BY cp) FILTER (WHERE late = 1) AS top_counterpart_late,
  mode() WITHIN GROUP (ORDER BY cp) FILTER (WHERE late = 0) AS top_counterpart_on_time,
  mode() WITHIN GROUP (ORDER BY cp) AS top_counterpart
FROM l GROUP BY 1
