SELECT bedrooms, avg(price) AS mean FROM lake_listings GROUP BY bedrooms
