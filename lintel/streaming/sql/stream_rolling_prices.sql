SELECT area, period_start, count(*) AS n_rows,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price
FROM (
    SELECT area, price, snapshot_date - unnest(range(7))::INTEGER AS period_start
    FROM daily_listings WHERE price > 0 AND landed_at::DATE - snapshot_date <= 3
)
GROUP BY area, period_start
