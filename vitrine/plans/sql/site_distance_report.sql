-- Warehouses as WKT points with geodesic kilometres from 'Depósito Serra Alta'.
WITH o AS (SELECT location FROM warehouses WHERE name = 'Depósito Serra Alta' ORDER BY warehouse_id LIMIT 1)
SELECT w.warehouse_id, w.name, 'POINT(' || w.location.lng::VARCHAR || ' ' || w.location.lat::VARCHAR || ')' AS wkt,
       w.address.city AS address_city,
       round(GEODESIC_M[o.location.lat | o.location.lng | w.location.lat | w.location.lng] / 1000, 2) AS distance_km
FROM warehouses w LEFT JOIN o ON true
