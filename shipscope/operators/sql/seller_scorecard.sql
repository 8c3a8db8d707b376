WITH s AS (SELECT order_id, avg(review_score) AS score FROM (SELECT DISTINCT * FROM order_reviews) WHERE order_id IS NOT NULL GROUP BY 1),
r AS (SELECT i.seller_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month,
        o.order_delivered_customer_date IS NOT NULL AS delivered,
        coalesce(o.order_delivered_customer_date <= o.order_estimated_delivery_date, false) AS on_time,
        CAST(floor((epoch_us(o.order_delivered_carrier_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0) AS INTEGER) AS hand_over,
        s.score
      FROM order_headers o JOIN order_items i ON i.order_id = o.order_id LEFT JOIN s ON s.order_id = o.order_id)
SELECT seller_id, month, count(*)::BIGINT AS items, count(*) FILTER (WHERE delivered)::BIGINT AS delivered_items,
       count(*) FILTER (WHERE on_time)::BIGINT AS on_time_items, quantile_cont(hand_over::DOUBLE, 0.5) AS median_hand_over_days,
       avg(score::DOUBLE) AS avg_review_score,
       CASE WHEN count(*) FILTER (WHERE delivered) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE on_time) / count(*) FILTER (WHERE delivered) END AS otd
FROM r GROUP BY 1, 2
