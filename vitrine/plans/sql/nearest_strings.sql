-- The ten distinct categories closest to 'relogio' by trigram distance.
WITH s AS (SELECT DISTINCT product_category_name AS category FROM products WHERE product_category_name IS NOT NULL)
SELECT category, 1 - TRIGRAM_SIM[TRIGRAMS[category] | TRIGRAMS['relogio']] AS distance FROM s ORDER BY distance, category LIMIT 10
