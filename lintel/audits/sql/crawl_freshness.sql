WITH crawls AS (
    SELECT search_id, snapshot_date, min(landed_at)::DATE > snapshot_date AS late,
           count(DISTINCT landed_at) > 1 AS rerun,
           snapshot_date - lag(snapshot_date) OVER (PARTITION BY search_id ORDER BY snapshot_date) AS gap
    FROM daily_listings GROUP BY search_id, snapshot_date
)
SELECT search_id, count(snapshot_date) AS n_crawls, max(snapshot_date) AS last_date,
       ((SELECT max(snapshot_date) FROM daily_listings) - max(snapshot_date))::INTEGER AS days_behind,
       max(gap)::INTEGER AS longest_gap, count(*) FILTER (late) AS n_late, count(*) FILTER (rerun) AS n_rerun
FROM searches LEFT JOIN crawls USING (search_id) GROUP BY search_id
