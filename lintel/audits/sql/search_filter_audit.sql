WITH latest AS (
    SELECT * FROM daily_listings
    QUALIFY row_number() OVER (PARTITION BY search_id, id ORDER BY snapshot_date DESC, row_id DESC) = 1
), faults AS (
    SELECT search_id, id, bedrooms > 0 AND bedrooms < minimum_beds AS too_small,
           contains(lower(terms), 'retirement') AS retirement,
           contains(lower(terms), 'shared ownership') AS shared
    FROM searches LEFT JOIN latest USING (search_id)
)
SELECT search_id, count(id) AS n_listings, count(*) FILTER (too_small) AS n_too_small,
       count(*) FILTER (retirement) AS n_retirement, count(*) FILTER (shared) AS n_shared,
       count(*) FILTER (too_small OR retirement OR shared) AS n_wrong
FROM faults GROUP BY search_id
