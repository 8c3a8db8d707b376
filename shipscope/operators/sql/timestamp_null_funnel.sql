SELECT order_status, count(*)::BIGINT AS orders,
  count(*) FILTER (WHERE order_purchase_timestamp IS NULL)::BIGINT AS null_purchase,
  count(*) FILTER (WHERE order_approved_at IS NULL)::BIGINT AS null_approved,
  count(*) FILTER (WHERE order_delivered_carrier_date IS NULL)::BIGINT AS null_carrier,
  count(*) FILTER (WHERE order_delivered_customer_date IS NULL)::BIGINT AS null_arrival,
  count(*) FILTER (WHERE order_estimated_delivery_date IS NULL)::BIGINT AS null_estimate
FROM order_headers GROUP BY 1
