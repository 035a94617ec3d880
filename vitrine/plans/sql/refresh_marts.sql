-- Rows stored per refreshed mart.
SELECT 'sales_by_category_monthly' AS mart_name, count(*)::BIGINT AS rows FROM ({sales_by_category_monthly}) m1
UNION ALL SELECT 'customer_segments', count(*) FROM ({customer_segments}) m2
UNION ALL SELECT 'seller_performance', count(*) FROM ({seller_performance}) m3
