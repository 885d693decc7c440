SELECT snapshot_date, area, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       count(DISTINCT id || price) AS n_finger_prints, sum(price)::BIGINT AS price_sum
FROM (
    SELECT * FROM daily_listings
    QUALIFY landed_at = max(landed_at) OVER (PARTITION BY snapshot_date, area, search_id)
)
GROUP BY snapshot_date, area
