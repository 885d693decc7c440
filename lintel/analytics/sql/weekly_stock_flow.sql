WITH active AS (
    SELECT DISTINCT area, id, date_trunc('week', snapshot_date)::DATE AS week_start FROM daily_listings
), grid AS (
    SELECT area, id, unnest((
        SELECT generate_series(min(week_start), max(week_start), INTERVAL 7 DAY) FROM active
    ))::DATE AS week_start
    FROM (SELECT DISTINCT area, id FROM active)
), states AS (
    SELECT area, week_start, active.id IS NOT NULL AS is_on,
           lag(active.id IS NOT NULL, 1, false) OVER in_order AS was_on,
           count(active.id) OVER in_order AS weeks_on
    FROM grid LEFT JOIN active USING (area, id, week_start)
    WINDOW in_order AS (PARTITION BY area, id ORDER BY week_start)
)
SELECT area, week_start, count(*) FILTER (is_on) AS n_active,
       count(*) FILTER (is_on AND weeks_on = 1) AS n_new,
       count(*) FILTER (is_on AND weeks_on > 1 AND NOT was_on) AS n_returned,
       count(*) FILTER (was_on AND NOT is_on) AS n_gone
FROM states GROUP BY area, week_start
