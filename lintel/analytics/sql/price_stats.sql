SELECT bedrooms, min(price) AS "min", max(price) AS "max", avg(price) AS mean
FROM lake_listings GROUP BY bedrooms
