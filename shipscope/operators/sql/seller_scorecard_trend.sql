WITH s AS (SELECT order_id, avg(review_score) AS score FROM (SELECT DISTINCT * FROM order_reviews) WHERE order_id IS NOT NULL GROUP BY 1),
r AS (SELECT i.seller_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month,
        o.order_delivered_customer_date IS NOT NULL AS delivered,
        coalesce(o.order_delivered_customer_date <= o.order_estimated_delivery_date, false) AS on_time,
        s.score
      FROM order_headers o JOIN order_items i ON i.order_id = o.order_id LEFT JOIN s ON s.order_id = o.order_id),
c AS (SELECT seller_id, month, count(*)::BIGINT AS items, avg(score::DOUBLE) AS avg_review_score,
        CASE WHEN count(*) FILTER (WHERE delivered) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE on_time) / count(*) FILTER (WHERE delivered) END AS otd
      FROM r WHERE month IS NOT NULL GROUP BY 1, 2)
SELECT seller_id, month, items, otd, avg_review_score, lag(month) OVER w AS previous_month,
       otd - lag(otd) OVER w AS otd_change, avg_review_score - lag(avg_review_score) OVER w AS score_change
FROM c WINDOW w AS (PARTITION BY seller_id ORDER BY month)
