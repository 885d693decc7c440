WITH marked AS (
    SELECT snapshot_date, price,
           finger_print NOT IN (SELECT finger_print FROM lake_listings)
               AND snapshot_date = min(snapshot_date) OVER (PARTITION BY finger_print) AS inserted
    FROM ${operators/fingerprinted_sightings}
), dates AS (
    SELECT snapshot_date, count(*) AS snapshot_rows, count(*) FILTER (inserted) AS inserted_rows,
           coalesce(sum(price) FILTER (inserted), 0)::BIGINT AS inserted_price_sum
    FROM marked GROUP BY snapshot_date
)
SELECT *, ((SELECT count(*) FROM lake_listings) + sum(inserted_rows) OVER (ORDER BY snapshot_date))::BIGINT AS lake_rows
FROM dates
