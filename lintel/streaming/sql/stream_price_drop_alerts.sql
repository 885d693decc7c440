SELECT *, (previous_low - price) / previous_low AS drop_share
FROM (
    SELECT row_id, id, area, snapshot_date, price,
           min(price) OVER (
               PARTITION BY id ORDER BY landed_at, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS previous_low
    FROM daily_listings WHERE price > 0
)
WHERE price < previous_low
