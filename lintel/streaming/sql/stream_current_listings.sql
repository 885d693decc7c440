SELECT id, listing_title, description, listed_date, address, price, bedrooms, bathrooms, livingrooms,
       terms, id || price AS finger_print, area, first_seen, last_seen, n_rows
FROM ${operators/latest_sightings} JOIN ${operators/dates_seen} USING (id)
