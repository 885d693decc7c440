SELECT * EXCLUDE (row_id, search_id, area, snapshot_date, landed_at)
FROM ${operators/fingerprinted_sightings}
QUALIFY snapshot_date = min(snapshot_date) OVER (PARTITION BY finger_print)
