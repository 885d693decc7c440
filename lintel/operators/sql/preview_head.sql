SELECT snapshot_date, area,
       (row_number() OVER (PARTITION BY snapshot_date, area ORDER BY row_id))::INTEGER AS row_no,
       * EXCLUDE (row_id, search_id, area, snapshot_date, landed_at)
FROM ${operators/fingerprinted_sightings}
QUALIFY row_no <= 5
