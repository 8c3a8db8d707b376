WITH x AS (SELECT c.customer_unique_id, o.order_id, o.order_purchase_timestamp AS t, p.payment_value
           FROM order_headers o JOIN customers c USING (customer_id) JOIN (SELECT DISTINCT * FROM order_payments) p ON p.order_id = o.order_id WHERE c.customer_unique_id IS NOT NULL),
per AS (SELECT customer_unique_id, count(DISTINCT order_id) AS orders, avg(payment_value) AS mp, sum(payment_value) AS tp,
        CAST((epoch_us(max(t)) - epoch_us(min(t))) // 86400000000 AS INTEGER) AS lt FROM x GROUP BY 1)
SELECT count(*)::BIGINT AS customers, round(avg(orders)::DECIMAL(38,10), 2)::DOUBLE AS avg_orders, round(avg(mp)::DECIMAL(38,10), 2)::DOUBLE AS avg_payment,
  round(avg(tp)::DECIMAL(38,10), 2)::DOUBLE AS avg_total_paid, round(avg(lt)::DECIMAL(38,10), 2)::DOUBLE AS avg_lifetime_days FROM per
