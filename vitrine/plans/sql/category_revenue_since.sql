-- Top ten categories by mart revenue from 2018 on.
SELECT category, sum(gross_revenue)::DECIMAL(18,2) AS revenue
FROM ({sales_by_category_monthly}) m WHERE year_month >= DATE '2018-01-01'
GROUP BY category ORDER BY revenue DESC, category LIMIT 10
