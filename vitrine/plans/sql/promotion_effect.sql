-- Items sold, prices and items a day inside and outside each product's promotions.
WITH o AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at, order_status, order_purchase_timestamp) = 1),
sales AS (SELECT i.product_id, i.price, epoch_us(o.order_purchase_timestamp) AS ts FROM (SELECT DISTINCT * FROM order_items) i JOIN o USING (order_id)
          WHERE o.order_status = 'delivered'),
span AS (SELECT coalesce(min(ts), 0) AS a, coalesce(max(ts), 0) AS b FROM sales),
p AS (SELECT product_id, coalesce(epoch_us(period."start"), -4e18::BIGINT) AS s, coalesce(epoch_us(period."end"), 4e18::BIGINT) AS e FROM promotions),
cut AS (SELECT product_id, greatest(s, a) AS s, least(e, b) AS e FROM p, span WHERE e > s AND least(e, b) > greatest(s, a)),
-- Between neighbouring period bounds a product is either covered throughout or not at all.
bounds AS (SELECT DISTINCT product_id, unnest([s, e]) AS edge FROM cut),
steps AS (SELECT product_id, edge, lead(edge) OVER (PARTITION BY product_id ORDER BY edge) AS till FROM bounds),
days AS (SELECT product_id, sum(till - edge) AS covered FROM steps WHERE EXISTS (
  SELECT 1 FROM cut WHERE cut.product_id = steps.product_id AND cut.s <= steps.edge AND cut.e >= steps.till) GROUP BY 1),
sold AS (SELECT *, EXISTS (SELECT 1 FROM p WHERE p.product_id = sales.product_id AND ts >= p.s AND ts < p.e) AS hit FROM sales),
n AS (SELECT product_id, count(*) FILTER (hit) AS i, count(*) FILTER (NOT hit) AS u, avg(price) FILTER (hit) AS pi, avg(price) FILTER (NOT hit) AS pu
      FROM sold GROUP BY 1),
r AS (SELECT product_id, coalesce(i, 0) AS i, coalesce(u, 0) AS u, pi, pu, coalesce(covered, 0) / 86400000000.0 AS di,
             (b - a - coalesce(covered, 0)) / 86400000000.0 AS du
      FROM (SELECT DISTINCT product_id FROM promotions) LEFT JOIN n USING (product_id) LEFT JOIN days USING (product_id), span)
SELECT product_id, i, u, pi, pu, di, du, i / nullif(di, 0), u / nullif(du, 0) FROM r
