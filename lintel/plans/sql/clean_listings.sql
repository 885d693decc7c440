SELECT id, area,
       nullif(trim(regexp_replace(listing_title, '[ \t\n\r]+', ' ', 'g'), ' '), '') AS listing_title,
       nullif(trim(regexp_replace(description, '[ \t\n\r]+', ' ', 'g'), ' '), '') AS description,
       CASE WHEN regexp_full_match(listed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND listed_date >= '0001'
            THEN try_cast(listed_date AS DATE) END AS listed_date,
       nullif(trim(regexp_replace(address, '[ \t\n\r]+', ' ', 'g'), ' '), '') AS address,
       CASE WHEN price > 0 THEN price END AS price,
       CASE WHEN bedrooms > 0 THEN bedrooms END AS bedrooms,
       CASE WHEN bathrooms > 0 THEN bathrooms END AS bathrooms,
       CASE WHEN livingrooms > 0 THEN livingrooms END AS livingrooms,
       CASE WHEN terms NOT IN ('', '[]') THEN terms END AS terms,
       first_seen, last_seen
FROM ${operators/latest_sightings} JOIN ${operators/dates_seen} USING (id)
