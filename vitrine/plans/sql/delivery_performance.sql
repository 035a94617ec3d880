-- Floored delivery and estimated days of delivered rows and the on-time rate.
WITH d AS (
  SELECT floor(epoch_us(order_delivered_customer_date - order_purchase_timestamp) / 86400000000.0) AS dd,
         floor(epoch_us(order_estimated_delivery_date - order_purchase_timestamp) / 86400000000.0) AS ed
  FROM order_headers WHERE order_status = 'delivered')
SELECT count(*)::BIGINT AS orders, avg(dd) AS avg_delivery_days, avg(ed) AS avg_estimated_days, avg(dd - ed) AS avg_delay,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE dd - ed <= 0) / count(*) END AS on_time_rate
FROM d
