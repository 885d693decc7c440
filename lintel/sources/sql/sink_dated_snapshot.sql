SELECT snapshot_date, count(*) AS n_rows, sum(price)::BIGINT AS price_sum
FROM daily_listings GROUP BY snapshot_date
