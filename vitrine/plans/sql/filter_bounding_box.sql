-- Raw survey points inside the table's inclusive box.
SELECT * FROM geo_points WHERE geolocation_lat BETWEEN -33.75 AND 5.27 AND geolocation_lng BETWEEN -73.99 AND -34.73
