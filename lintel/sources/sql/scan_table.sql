SELECT * FROM lake_listings
