WITH t AS (SELECT order_id, epoch_us(order_purchase_timestamp) AS p, epoch_us(order_delivered_carrier_date) AS c,
                  epoch_us(order_delivered_customer_date) AS a, epoch_us(order_estimated_delivery_date) AS e FROM order_headers WHERE order_status = 'delivered'),
o AS (SELECT order_id, floor((e - p) / 86400000000)::INT AS estimate_length, 100.0::DOUBLE * (c - p) / (e - p) AS seller_pct,
             100.0::DOUBLE * (a - c) / (e - p) AS carrier_pct, a > e AS late FROM t WHERE e > p AND c IS NOT NULL AND a IS NOT NULL),
u AS (SELECT estimate_length, avg(seller_pct) AS usual_seller_pct, avg(carrier_pct) AS usual_carrier_pct FROM o WHERE NOT late GROUP BY 1)
SELECT order_id, estimate_length, seller_pct, carrier_pct, usual_seller_pct, usual_carrier_pct,
       CASE WHEN seller_pct > usual_seller_pct AND carrier_pct > usual_carrier_pct THEN 'both' WHEN seller_pct > usual_seller_pct THEN 'seller'
            WHEN carrier_pct > usual_carrier_pct THEN 'carrier' END AS fault
FROM o LEFT JOIN u USING (estimate_length) WHERE late
