WITH i AS (
  SELECT c.customer_state, CAST(o.order_delivered_carrier_date AS DATE) AS h, CAST(o.order_delivered_customer_date AS DATE) AS a,
    coalesce(o.order_delivered_customer_date > o.order_estimated_delivery_date, false) AS late
  FROM order_headers o JOIN order_items USING (order_id) LEFT JOIN customers c ON c.customer_id = o.customer_id
  WHERE o.order_delivered_carrier_date <= o.order_delivered_customer_date),
d AS (SELECT *, unnest(generate_series(h::TIMESTAMP, a::TIMESTAMP, INTERVAL 1 DAY))::DATE AS day FROM i)
SELECT customer_state, day, count(*)::BIGINT AS in_transit, (count(*) FILTER (h = day))::BIGINT AS handed_over,
  (count(*) FILTER (a = day))::BIGINT AS arrived, (100.0 * (count(*) FILTER (late)) / count(*))::DOUBLE AS late_pct
FROM d GROUP BY 1, 2
