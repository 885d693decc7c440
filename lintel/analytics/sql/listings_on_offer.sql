SELECT latest.*, snapshot_date = last_crawl AS on_offer
FROM ${operators/latest_sightings} latest
JOIN (SELECT search_id, max(snapshot_date) AS last_crawl FROM daily_listings GROUP BY search_id) USING (search_id)
