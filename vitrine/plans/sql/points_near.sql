-- Zip points within 50 km of (-46.64, -23.55) on a 6378.1 km sphere.
WITH zips AS (
  SELECT geolocation_zip_code_prefix AS zip_code_prefix, median(geolocation_lat) AS lat, median(geolocation_lng) AS lng
  FROM geo_points GROUP BY 1
  HAVING median(geolocation_lat) BETWEEN -34 AND 5.3 AND median(geolocation_lng) BETWEEN -74 AND -34
),
located AS (SELECT c.*, z.lat, z.lng FROM customers c JOIN zips z ON z.zip_code_prefix = c.customer_zip_code_prefix)
SELECT zip_code_prefix, SPHERE_M[lat | lng | -23.55 | -46.64 | 6378100.0] / 1000 AS distance_km FROM zips
WHERE SPHERE_M[lat | lng | -23.55 | -46.64 | 6378100.0] <= 50000
