WITH homes AS (SELECT * FROM ${operators/first_prices})
SELECT own.id, own.snapshot_date AS first_seen, own.price, count(other.id) AS n_comparables,
       avg(other.price) AS comparable_price, own.price / avg(other.price) AS price_ratio
FROM homes own
LEFT JOIN homes other
       ON other.area = own.area AND other.bedrooms = own.bedrooms AND other.bathrooms = own.bathrooms
      AND other.id <> own.id AND other.snapshot_date BETWEEN own.snapshot_date - 28 AND own.snapshot_date
GROUP BY own.id, own.snapshot_date, own.price
