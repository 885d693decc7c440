WITH arrivals AS (
  SELECT *, id || price AS finger_print,
         landed_at < max(landed_at) OVER (PARTITION BY search_id, snapshot_date) AS superseded
  FROM daily_listings
), stored AS (
  SELECT * FROM arrivals ANTI JOIN lake_listings USING (finger_print)
  QUALIFY row_number() OVER (PARTITION BY finger_print ORDER BY landed_at, row_id) = 1
), heirs AS (
  SELECT * FROM arrivals WHERE NOT superseded
  QUALIFY row_number() OVER (PARTITION BY finger_print ORDER BY landed_at, row_id) = 1
)
SELECT finger_print, if(heirs.row_id IS NULL, 'deleted', 'replaced') AS action,
       stored.row_id AS removed_row_id, heirs.row_id AS new_row_id,
       heirs.id, heirs.listing_title, heirs.description, heirs.listed_date, heirs.address,
       heirs.price, heirs.bedrooms, heirs.bathrooms, heirs.livingrooms, heirs.terms
FROM stored LEFT JOIN heirs USING (finger_print)
WHERE stored.superseded
