WITH seen AS (
    SELECT search_id, snapshot_date, id, arg_max(price, row_id) AS price
    FROM daily_listings GROUP BY search_id, snapshot_date, id
), steps AS (
    SELECT *, lag(snapshot_date) OVER (PARTITION BY search_id ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT search_id, snapshot_date FROM seen) QUALIFY previous_date IS NOT NULL
), newer AS (
    SELECT steps.*, id, price AS new_price FROM steps JOIN seen USING (search_id, snapshot_date)
), older AS (
    SELECT steps.*, id, price AS old_price
    FROM steps JOIN seen ON seen.search_id = steps.search_id AND seen.snapshot_date = steps.previous_date
)
SELECT search_id, snapshot_date, id, previous_date,
       CASE WHEN old_price IS NULL THEN 'added' WHEN new_price IS NULL THEN 'removed' ELSE 'repriced' END AS change,
       old_price, new_price
FROM newer FULL JOIN older USING (search_id, snapshot_date, previous_date, id)
WHERE old_price IS DISTINCT FROM new_price
