SELECT area, (row_number() OVER (PARTITION BY area ORDER BY price / bedrooms, id))::INTEGER AS place,
       id, address, price, bedrooms, price / bedrooms AS price_per_bedroom
FROM ${analytics/listings_on_offer}
WHERE on_offer AND bedrooms > 0 AND price >= 1000
QUALIFY place <= 10
