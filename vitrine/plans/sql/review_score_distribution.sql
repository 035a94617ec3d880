-- Count and share per review score with the overall mean and median.
SELECT review_score, count(*)::BIGINT AS reviews, count(*) * 100.0 / (SELECT count(*) FROM order_reviews) AS share_pct,
       (SELECT avg(review_score::DOUBLE) FROM order_reviews) AS mean_score,
       (SELECT quantile_cont(review_score::DOUBLE, 0.5) FROM order_reviews) AS median_score
FROM order_reviews GROUP BY review_score
