-- One located row per zip: median coordinates, box applied after the median (city/state compared loosely).
SELECT geolocation_zip_code_prefix AS zip_code_prefix, median(geolocation_lat) AS lat, median(geolocation_lng) AS lng,
       min(geolocation_city) AS city, min(geolocation_state) AS state
FROM geo_points GROUP BY 1
HAVING median(geolocation_lat) BETWEEN -34 AND 5.3 AND median(geolocation_lng) BETWEEN -74 AND -34
