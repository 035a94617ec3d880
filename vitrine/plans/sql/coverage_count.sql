-- Located customers within 50 km of each warehouse named 'Centro Logístico Paulista'.
WITH zips AS (
  SELECT geolocation_zip_code_prefix AS zip_code_prefix, median(geolocation_lat) AS lat, median(geolocation_lng) AS lng
  FROM geo_points GROUP BY 1
  HAVING median(geolocation_lat) BETWEEN -34 AND 5.3 AND median(geolocation_lng) BETWEEN -74 AND -34
),
located AS (SELECT c.*, z.lat, z.lng FROM customers c JOIN zips z ON z.zip_code_prefix = c.customer_zip_code_prefix)
SELECT w.warehouse_id, count(l.customer_id)::BIGINT AS customers
FROM warehouses w LEFT JOIN located l ON GEODESIC_M[l.lat | l.lng | w.location.lat | w.location.lng] <= 50000
WHERE w.name = 'Centro Logístico Paulista' GROUP BY w.warehouse_id
