SELECT *, sum(n_listings) OVER (PARTITION BY area ORDER BY band_start)
          / sum(n_listings) OVER (PARTITION BY area) AS cumulative_share
FROM (
    SELECT area, price // 50000 * 50000 AS band_start, count(*) AS n_listings,
           avg(bedrooms) FILTER (bedrooms > 0) AS mean_bedrooms
    FROM ${operators/current_prices} GROUP BY area, band_start
)
