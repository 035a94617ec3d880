-- Geolocation and review documents of which no candidate passes its validator.
WITH g AS (
  SELECT geolocation_zip_code_prefix AS id, coalesce(length(geolocation_city) <= 60, false) AS city,
         coalesce(regexp_full_match(geolocation_state, '[A-Z]{2}'), false) AS state, coalesce(id BETWEEN 1000 AND 99999, false) AS zip
  FROM geo_points WHERE geolocation_lat BETWEEN -34 AND 5.3 AND geolocation_lng BETWEEN -74 AND -34
)
SELECT 'geolocation', id::VARCHAR, 'rejected', list_filter([CASE WHEN NOT bool_and(city) THEN 'city_length' END,
  CASE WHEN NOT bool_and(state) THEN 'state_pattern' END, CASE WHEN NOT bool_and(zip) THEN 'zip_range' END], lambda x: x IS NOT NULL)
FROM g GROUP BY id HAVING NOT bool_or(city AND state AND zip)
UNION ALL
SELECT 'reviews', review_id, 'warned', ['score_range'] FROM order_reviews GROUP BY review_id HAVING NOT bool_or(review_score BETWEEN 1 AND 5)
