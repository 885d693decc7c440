WITH gaps AS (
    SELECT id, snapshot_date, price,
           snapshot_date - lag(snapshot_date) OVER (PARTITION BY id ORDER BY snapshot_date) AS gap
    FROM daily_listings
), numbered AS (
    SELECT *, count(*) FILTER (gap > 14) OVER (PARTITION BY id ORDER BY snapshot_date) AS spell_no FROM gaps
)
SELECT id, min(snapshot_date) AS spell_start, max(snapshot_date) AS spell_end, count(*) AS n_rows,
       min(price) FILTER (price > 0) AS lowest_price
FROM numbered GROUP BY id, spell_no
