SELECT bedrooms, (row_number() OVER (ORDER BY min(row_id)))::INTEGER AS group_no,
       min(row_id) AS first_row_id, min(price) AS "min", max(price) AS "max", avg(price) AS mean
FROM daily_listings GROUP BY bedrooms
