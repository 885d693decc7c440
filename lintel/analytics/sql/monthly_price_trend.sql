WITH months AS (
    SELECT bedrooms, month_start, count(*) AS n_prices, avg(price) AS mean_price,
           median(price::DOUBLE) AS median_price
    FROM (SELECT DISTINCT id, price, bedrooms, listed_date, month_start FROM ${analytics/dated_prices})
    GROUP BY bedrooms, month_start
)
SELECT own.*, own.median_price / month_ago.median_price AS month_ratio,
       own.median_price / year_ago.median_price AS year_ratio
FROM months own
LEFT JOIN months month_ago
       ON month_ago.bedrooms = own.bedrooms AND month_ago.month_start + INTERVAL 1 MONTH = own.month_start
LEFT JOIN months year_ago
       ON year_ago.bedrooms = own.bedrooms AND year_ago.month_start + INTERVAL 12 MONTH = own.month_start
