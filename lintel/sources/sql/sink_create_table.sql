SELECT * EXCLUDE (row_id, search_id, area, snapshot_date, landed_at)
FROM ${operators/fingerprinted_sightings}
