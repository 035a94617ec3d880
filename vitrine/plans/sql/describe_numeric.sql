-- Count, mean, sample std, min, interpolated quartiles and max of the main numeric columns.
WITH v AS (
  SELECT 'order_items' AS table_name, 'price' AS column_name, price::DOUBLE AS x FROM order_items
  UNION ALL SELECT 'order_items', 'freight_value', freight_value::DOUBLE FROM order_items
  UNION ALL SELECT 'order_payments', 'payment_value', payment_value::DOUBLE FROM order_payments
  UNION ALL SELECT 'order_payments', 'payment_installments', payment_installments::DOUBLE FROM order_payments
  UNION ALL SELECT 'order_reviews', 'review_score', review_score::DOUBLE FROM order_reviews)
SELECT table_name, column_name, count(x)::BIGINT AS count, avg(x) AS mean,
       CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM v GROUP BY table_name, column_name
