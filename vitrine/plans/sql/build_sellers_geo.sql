-- Seller documents with the GeoJSON point of their zip.
WITH z AS (SELECT geolocation_zip_code_prefix AS zip, median(geolocation_lat) AS lat, median(geolocation_lng) AS lng
           FROM geo_points GROUP BY 1
           HAVING median(geolocation_lat) BETWEEN -34 AND 5.3 AND median(geolocation_lng) BETWEEN -74 AND -34)
SELECT s.seller_id AS _id, s.seller_zip_code_prefix AS zip_code_prefix, s.seller_city AS city, s.seller_state AS state,
       CASE WHEN z.zip IS NULL THEN NULL ELSE {'type': 'Point', 'coordinates': [z.lng, z.lat]} END AS location
FROM sellers s LEFT JOIN z ON z.zip = s.seller_zip_code_prefix
