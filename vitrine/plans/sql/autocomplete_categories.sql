-- Category suggestions for 'livro' with similarity and product count.
WITH s AS (SELECT product_category_name AS category, count(*) AS products_count FROM products
           WHERE product_category_name IS NOT NULL GROUP BY 1),
t AS (SELECT category, TRIGRAM_SIM[TRIGRAMS[category] | TRIGRAMS['livro']] AS similarity_score, products_count FROM s)
SELECT category, similarity_score, products_count::BIGINT AS products_count FROM t WHERE similarity_score >= 0.2
ORDER BY similarity_score DESC, products_count DESC, category LIMIT 10
