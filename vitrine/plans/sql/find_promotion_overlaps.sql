-- Pairs of promotions of one product whose half-open periods overlap (null bounds unbounded).
WITH p AS (SELECT promotion_id, product_id, period."start" AS s, period."end" AS e FROM promotions
           WHERE period."start" IS NULL OR period."end" IS NULL OR period."end" > period."start"),
x AS (
  SELECT a.product_id, a.promotion_id AS promotion_id_a, b.promotion_id AS promotion_id_b,
         CASE WHEN a.s IS NULL THEN b.s WHEN b.s IS NULL THEN a.s ELSE greatest(a.s, b.s) END AS overlap_start,
         CASE WHEN a.e IS NULL THEN b.e WHEN b.e IS NULL THEN a.e ELSE least(a.e, b.e) END AS overlap_end
  FROM p a JOIN p b ON a.product_id = b.product_id AND a.promotion_id < b.promotion_id)
SELECT * FROM x WHERE overlap_start IS NULL OR overlap_end IS NULL OR overlap_start < overlap_end
