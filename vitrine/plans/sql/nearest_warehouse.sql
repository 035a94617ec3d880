-- Nearest active warehouse on the mean-radius sphere, reported with its geodesic kilometres.
WITH zips AS (
  SELECT geolocation_zip_code_prefix AS zip_code_prefix, median(geolocation_lat) AS lat, median(geolocation_lng) AS lng
  FROM geo_points GROUP BY 1
  HAVING median(geolocation_lat) BETWEEN -34 AND 5.3 AND median(geolocation_lng) BETWEEN -74 AND -34
),
located AS (SELECT c.*, z.lat, z.lng FROM customers c JOIN zips z ON z.zip_code_prefix = c.customer_zip_code_prefix),
d AS (
  SELECT l.customer_id, w.warehouse_id, w.name AS warehouse_name,
         SPHERE_M[l.lat | l.lng | w.location.lat | w.location.lng | 6371008.8] AS sd,
         round(GEODESIC_M[l.lat | l.lng | w.location.lat | w.location.lng] / 1000, 2) AS distance_km
  FROM located l, warehouses w WHERE w.active
)
SELECT customer_id, warehouse_id, warehouse_name, distance_km FROM d
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sd, warehouse_id) = 1
