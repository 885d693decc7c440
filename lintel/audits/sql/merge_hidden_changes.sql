WITH numbered AS (
    SELECT id, price, finger_print, snapshot_date, row_number() OVER (ORDER BY snapshot_date, row_id) AS nth,
           struct_pack(listing_title, description, listed_date, address, bedrooms, bathrooms, livingrooms, terms) AS content
    FROM ${operators/fingerprinted_sightings}
), latest AS (
    SELECT * FROM numbered QUALIFY nth = max(nth) OVER (PARTITION BY id)
), kept AS (
    SELECT * FROM numbered QUALIFY nth = min(nth) OVER (PARTITION BY finger_print)
), compared AS (
    SELECT latest.id,
           CASE WHEN kept.id <> latest.id THEN 'collision'
                WHEN EXISTS (
                    SELECT 1 FROM numbered other
                    WHERE other.id = latest.id AND other.nth > kept.nth
                      AND other.price > 0 AND other.price <> latest.price
                ) THEN 'price_return'
                WHEN kept.content IS DISTINCT FROM latest.content THEN 'edited' END AS reason,
           latest.price, kept.snapshot_date AS stored_date, latest.snapshot_date AS last_date
    FROM latest JOIN kept USING (finger_print)
)
SELECT * FROM compared WHERE reason IS NOT NULL
