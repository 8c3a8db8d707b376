SELECT CAST(hour(order_purchase_timestamp) AS INTEGER) AS purchase_hour, count(*)::BIGINT AS payment_rows, (sum(payment_value)::DOUBLE / count(payment_value)) AS avg_payment
FROM order_headers o JOIN (SELECT DISTINCT * FROM order_payments) p USING (order_id) WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1
