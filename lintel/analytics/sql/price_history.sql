WITH closing AS (
    SELECT id, snapshot_date, arg_max(price, row_id) AS price
    FROM daily_listings WHERE price > 0 GROUP BY id, snapshot_date
), changes AS (
    SELECT *, lag(price) OVER (PARTITION BY id ORDER BY snapshot_date) AS previous_price
    FROM closing QUALIFY price IS DISTINCT FROM previous_price
)
SELECT id, (row_number() OVER in_order)::INTEGER AS version_no, price, previous_price,
       snapshot_date AS valid_from, lead(snapshot_date) OVER in_order AS valid_to
FROM changes WINDOW in_order AS (PARTITION BY id ORDER BY snapshot_date)
