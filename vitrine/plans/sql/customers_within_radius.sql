-- The 100 nearest located customers within 50 km of 'Armazém Baía Serena'.
WITH zips AS (
  SELECT geolocation_zip_code_prefix AS zip_code_prefix, median(geolocation_lat) AS lat, median(geolocation_lng) AS lng
  FROM geo_points GROUP BY 1
  HAVING median(geolocation_lat) BETWEEN -34 AND 5.3 AND median(geolocation_lng) BETWEEN -74 AND -34
),
located AS (SELECT c.*, z.lat, z.lng FROM customers c JOIN zips z ON z.zip_code_prefix = c.customer_zip_code_prefix),
d AS (
  SELECT l.customer_id, l.customer_state, GEODESIC_M[l.lat | l.lng | w.location.lat | w.location.lng] AS m
  FROM located l, warehouses w WHERE w.name = 'Armazém Baía Serena'
)
SELECT customer_id, customer_state, round(min(m) / 1000, 2) AS distance_km FROM d WHERE m <= 50000
GROUP BY customer_id, customer_state ORDER BY min(m), customer_id LIMIT 100
