SELECT id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen, count(*) AS n_rows
FROM daily_listings GROUP BY id
