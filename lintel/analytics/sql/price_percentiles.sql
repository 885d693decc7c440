SELECT area, bedrooms, count(*) AS n_listings,
       quantile_cont(price::DOUBLE, 0.1) AS p10, quantile_cont(price::DOUBLE, 0.25) AS p25,
       quantile_cont(price::DOUBLE, 0.5) AS p50, quantile_cont(price::DOUBLE, 0.75) AS p75,
       quantile_cont(price::DOUBLE, 0.9) AS p90
FROM ${operators/current_prices} GROUP BY area, bedrooms
