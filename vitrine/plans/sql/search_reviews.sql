-- Reviews ranked by weighted counts of 'entrega' and 'atrasou' among title and message words.
WITH w AS (
  SELECT review_id, order_id,
         3 * coalesce(len(list_filter(regexp_split_to_array(strip_accents(lower(review_comment_title)), '[^[:alnum:]]+'), lambda x: x IN ('entrega', 'atrasou'))), 0)
         + coalesce(len(list_filter(regexp_split_to_array(strip_accents(lower(review_comment_message)), '[^[:alnum:]]+'), lambda x: x IN ('entrega', 'atrasou'))), 0) AS score
  FROM order_reviews)
SELECT review_id, order_id, score::BIGINT AS score FROM w WHERE score > 0 ORDER BY score DESC, review_id, order_id LIMIT 20
