SELECT bedrooms, count(*) AS n_prices, min(price) AS "min", max(price) AS "max", avg(price) AS mean
FROM (SELECT DISTINCT id, price, bedrooms FROM daily_listings) GROUP BY bedrooms
