SELECT payment_type, count(*)::BIGINT AS payments,
  round(avg(payment_value), 2)::DOUBLE AS avg_value, round(avg(payment_installments)::DECIMAL(38,10), 2)::DOUBLE AS avg_installments
FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1
