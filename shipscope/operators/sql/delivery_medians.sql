SELECT median(((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0))::DOUBLE AS median_delivery_days,
       median(((epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) / 86400000000.0))::DOUBLE AS median_vs_estimate_days,
       median(((epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) / 86400000000.0)) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date)::DOUBLE AS median_lateness_days
FROM order_headers WHERE order_status = 'delivered'
