-- Sellers, sales and mean seller price per seller state.
SELECT seller_state, count(*)::BIGINT AS sellers, sum(gross_sales)::DECIMAL(18,2) AS gross_sales,
       MEAN_HALF_UP[sum(avg_price) | count(*) | 2]::DECIMAL(10,2) AS avg_price
FROM ({seller_performance}) s GROUP BY seller_state
