SELECT * EXCLUDE (row_id, search_id, area, snapshot_date, landed_at)
FROM ${operators/fingerprinted_sightings} ANTI JOIN lake_listings USING (finger_print)
QUALIFY row_number() OVER (PARTITION BY finger_print ORDER BY landed_at, row_id) = 1
