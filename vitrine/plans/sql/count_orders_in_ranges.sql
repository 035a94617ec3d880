-- Distinct orders purchased in four fixed half-open ranges.
WITH r(range_name, lo, hi) AS (VALUES
  ('june_2018', TIMESTAMP '2018-06-01', TIMESTAMP '2018-07-01'),
  ('upto_2016', TIMESTAMP '2016-01-01', TIMESTAMP '2017-01-01'),
  ('upto_2017', TIMESTAMP '2016-01-01', TIMESTAMP '2018-01-01'),
  ('upto_2018', TIMESTAMP '2016-01-01', TIMESTAMP '2019-01-01'))
SELECT r.range_name, count(DISTINCT o.order_id)::BIGINT AS orders
FROM r LEFT JOIN order_headers o ON o.order_purchase_timestamp >= r.lo AND o.order_purchase_timestamp < r.hi
GROUP BY r.range_name
