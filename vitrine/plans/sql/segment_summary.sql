-- Customers and mean value, frequency and recency per RFM segment.
SELECT segment, count(*)::BIGINT AS customers,
       MEAN_HALF_UP[sum(monetary_value) | count(*) | 2]::DECIMAL(18,2) AS avg_monetary,
       MEAN_HALF_UP[sum(frequency) | count(*) | 2]::DECIMAL(10,2) AS avg_frequency,
       MEAN_HALF_UP[sum(days_since_last) | count(*) | 0]::INT AS avg_days_since_last
FROM ({customer_segments}) s GROUP BY segment
