SELECT * FROM lake_listings
WHERE greatest(0, strlen(id), strlen(listing_title), strlen(description), strlen(listed_date),
               strlen(address), strlen(terms), strlen(finger_print)) <= 255
