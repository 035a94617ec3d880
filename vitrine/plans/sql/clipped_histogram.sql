-- Equal-width histograms of clipped item price and freight over the clipped range.
WITH v AS (
  SELECT 'price' AS series, least(greatest(price::DOUBLE, 0), 1000) AS x, 60 AS bins FROM order_items WHERE price IS NOT NULL
  UNION ALL SELECT 'freight_value', least(greatest(freight_value::DOUBLE, 0), 150), 50 FROM order_items WHERE freight_value IS NOT NULL),
r AS (SELECT series, bins, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v GROUP BY series, bins),
b AS (SELECT v.series, least(floor((v.x - r.lo) / ((r.hi - r.lo) / r.bins)), r.bins - 1)::INT AS bin, count(*) AS n
      FROM v JOIN r USING (series) GROUP BY 1, 2),
g AS (SELECT r.series, i.bin::INT AS bin, r.lo + i.bin * (r.hi - r.lo) / r.bins AS bin_start,
             r.lo + (i.bin + 1) * (r.hi - r.lo) / r.bins AS bin_end
      FROM r, LATERAL (SELECT range AS bin FROM range(r.bins)) i)
SELECT g.series, g.bin, g.bin_start, g.bin_end, coalesce(b.n, 0)::BIGINT AS count
FROM g LEFT JOIN b ON b.series = g.series AND b.bin = g.bin
