-- Distinct categories resembling 'cama lencol' (>= 0.2), scores rounded to 3 decimals.
WITH s AS (SELECT DISTINCT product_category_name AS category FROM products WHERE product_category_name IS NOT NULL),
t AS (SELECT category, TRIGRAM_SIM[TRIGRAMS[category] | TRIGRAMS['cama lencol']] AS similarity FROM s)
SELECT category, round(similarity, 3) AS score FROM t WHERE similarity >= 0.2 ORDER BY similarity DESC, category LIMIT 10
