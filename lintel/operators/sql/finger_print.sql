SELECT row_id, id, price, id || price AS finger_print FROM daily_listings
