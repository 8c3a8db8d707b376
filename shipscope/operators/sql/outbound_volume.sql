SELECT concat_ws('', s.seller_state, '_OUTBOUND') AS label, count(*)::BIGINT AS rows
FROM order_headers o LEFT JOIN order_items i USING (order_id) LEFT JOIN sellers s ON s.seller_id = i.seller_id GROUP BY 1
