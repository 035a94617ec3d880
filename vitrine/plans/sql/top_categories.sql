-- Top ten categories by 2018 revenue from the monthly mart.
SELECT category, sum(gross_revenue)::DECIMAL(18,2) AS total_revenue, sum(orders_count)::BIGINT AS total_orders,
       MEAN_HALF_UP[sum(avg_item_price) | count(avg_item_price) | 2]::DECIMAL(10,2) AS avg_price
FROM ({sales_by_category_monthly}) m WHERE year(year_month) = 2018
GROUP BY category ORDER BY total_revenue DESC, category LIMIT 10
