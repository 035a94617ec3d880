-- Freight, distance and delivery time from each seller state to each customer state.
WITH o AS (SELECT * FROM order_headers QUALIFY row_number() OVER (
  PARTITION BY order_id ORDER BY updated_at, order_status, customer_id, order_delivered_customer_date) = 1),
zips AS (
  SELECT geolocation_zip_code_prefix AS zip, median(geolocation_lat) AS lat, median(geolocation_lng) AS lng FROM geo_points GROUP BY 1
  HAVING median(geolocation_lat) BETWEEN -34 AND 5.3 AND median(geolocation_lng) BETWEEN -74 AND -34
),
lines AS (
  SELECT s.seller_state, c.customer_state, i.freight_value, a.lat AS alat, a.lng AS alng, b.lat AS blat, b.lng AS blng,
         (epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0 AS days
  FROM (SELECT DISTINCT * FROM order_items) i JOIN o USING (order_id) JOIN customers c USING (customer_id) JOIN sellers s USING (seller_id)
  LEFT JOIN zips a ON a.zip = s.seller_zip_code_prefix LEFT JOIN zips b ON b.zip = c.customer_zip_code_prefix
  WHERE o.order_status = 'delivered'
)
SELECT seller_state, customer_state, count(*), avg(freight_value),
       avg(CASE WHEN alat IS NOT NULL AND blat IS NOT NULL THEN GEODESIC_M[alat | alng | blat | blng] / 1000 END), avg(days)
FROM lines GROUP BY ALL
