SELECT CASE WHEN grouping(area) = 0 THEN 'area' WHEN grouping(county) = 0 THEN 'county' ELSE 'all' END AS level,
       county, area, bedrooms, count(*) AS n_listings,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price
FROM (
    SELECT coalesce(county, 'unknown') AS county, area, bedrooms, price
    FROM ${operators/current_prices} LEFT JOIN areas USING (area)
)
GROUP BY ROLLUP (county, area), ROLLUP (bedrooms)
HAVING count(*) > 0
