WITH weekly AS (
    SELECT area, id, date_trunc('week', snapshot_date)::DATE AS week_start, price
    FROM daily_listings WHERE price > 0
    QUALIFY row_number() OVER (PARTITION BY area, id, week_start ORDER BY snapshot_date DESC, row_id DESC) = 1
), weeks AS (
    SELECT own.area, own.week_start, count(earlier.id) AS n_matched,
           exp(avg(ln(own.price / earlier.price))) AS week_ratio
    FROM weekly own
    LEFT JOIN weekly earlier
           ON earlier.area = own.area AND earlier.id = own.id AND earlier.week_start + 7 = own.week_start
    GROUP BY own.area, own.week_start
)
SELECT *, 100 * product(coalesce(week_ratio, 1)) OVER (PARTITION BY area ORDER BY week_start) AS price_index
FROM weeks
