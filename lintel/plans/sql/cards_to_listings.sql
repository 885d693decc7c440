SELECT card_id, id, coalesce(listing_title, '') AS listing_title,
       coalesce(description, '') AS description, listed_date, coalesce(address, '') AS address,
       price, bedrooms, bathrooms, livingrooms, terms, id || price AS finger_print
FROM raw_cards
JOIN ${operators/parse_listed_date} dates USING (card_id)
JOIN ${operators/parse_price} prices USING (card_id)
JOIN ${operators/parse_rooms} rooms USING (card_id)
JOIN ${operators/format_terms} formatted USING (card_id)
WHERE id IS NOT NULL AND coalesce(dates.error, prices.error, rooms.error) IS NULL
