-- Histograms of delivery days and delay of delivered orders.
WITH d AS (
  SELECT floor((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0)::BIGINT AS dd,
         floor((epoch_us(order_estimated_delivery_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0)::BIGINT AS ed
  FROM order_headers WHERE order_status = 'delivered'
),
v AS (SELECT 'delivery_days' AS series, greatest(0, least(80, dd)) AS v FROM d WHERE dd IS NOT NULL
      UNION ALL SELECT 'delay', greatest(-30, least(30, dd - ed)) FROM d WHERE dd - ed IS NOT NULL),
r AS (SELECT series, min(v) AS lo, max(v) AS hi FROM v GROUP BY 1),
n AS (SELECT series, CASE WHEN lo = hi THEN 25 ELSE least((v - lo) * 50 // (hi - lo), 49) END AS bin, count(*) AS n FROM v JOIN r USING (series) GROUP BY 1, 2),
w AS (SELECT series, CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END::DOUBLE AS lo, CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END::DOUBLE AS hi FROM r)
SELECT w.series, b.bin, lo + b.bin * (hi - lo) / 50, lo + (b.bin + 1) * (hi - lo) / 50, coalesce(n, 0)
FROM w CROSS JOIN range(50) b(bin) LEFT JOIN n ON n.series = w.series AND n.bin = b.bin
