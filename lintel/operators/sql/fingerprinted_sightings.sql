SELECT *, id || price AS finger_print FROM daily_listings
