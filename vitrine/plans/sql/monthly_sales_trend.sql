-- Orders and revenue per month from the monthly mart.
SELECT year_month, sum(orders_count)::BIGINT AS orders, sum(gross_revenue)::DECIMAL(18,2) AS revenue
FROM ({sales_by_category_monthly}) m GROUP BY year_month
