-- Orders per purchase month reaching each lifecycle step, with median hours between steps.
WITH o AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at, order_status,
  order_purchase_timestamp NULLS FIRST, order_approved_at NULLS FIRST, order_delivered_carrier_date NULLS FIRST,
  order_delivered_customer_date NULLS FIRST) = 1)
SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month, count(*)::BIGINT AS orders,
       count(order_approved_at)::BIGINT AS approved, count(order_delivered_carrier_date)::BIGINT AS shipped,
       count(order_delivered_customer_date)::BIGINT AS delivered,
       quantile_cont(epoch_us(order_approved_at - order_purchase_timestamp) / 3600000000.0, 0.5) AS median_hours_to_approve,
       quantile_cont(epoch_us(order_delivered_carrier_date - order_approved_at) / 3600000000.0, 0.5) AS median_hours_to_carrier,
       quantile_cont(epoch_us(order_delivered_customer_date - order_delivered_carrier_date) / 3600000000.0, 0.5) AS median_hours_to_customer
FROM o GROUP BY 1
