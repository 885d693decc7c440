SELECT DISTINCT * FROM lake_listings
