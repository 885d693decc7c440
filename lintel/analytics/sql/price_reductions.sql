WITH listings AS (
    SELECT own.area, own.bedrooms, (own.price - min(later.price)) / own.price AS cut,
           min(later.snapshot_date) - own.snapshot_date AS wait
    FROM ${operators/first_prices} own
    LEFT JOIN daily_listings later ON later.id = own.id AND later.price > 0 AND later.price < own.price
    GROUP BY own.id, own.area, own.bedrooms, own.price, own.snapshot_date
)
SELECT area, bedrooms, count(*) AS n_listings, count(cut) AS n_reduced,
       median(cut) AS median_cut, avg(wait) AS mean_wait_days
FROM listings GROUP BY area, bedrooms
