SELECT * EXCLUDE (row_id, search_id, area, snapshot_date, landed_at)
FROM ${operators/fingerprinted_sightings} ANTI JOIN lake_listings USING (id, price)
QUALIFY row_number() OVER (PARTITION BY id, price ORDER BY snapshot_date, row_id) = 1
