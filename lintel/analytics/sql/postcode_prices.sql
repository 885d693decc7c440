WITH homes AS (
    SELECT area, price, regexp_extract_all(address, '[^, \t\n\r]+')[-1] AS word
    FROM ${operators/current_prices}
), districts AS (
    SELECT area,
           CASE WHEN regexp_full_match(word, '[A-Za-z]{1,2}[0-9]{1,2}[A-Za-z]?') THEN upper(word)
                ELSE 'unknown' END AS postcode,
           count(*) AS n_listings, median(price::DOUBLE) AS median_price
    FROM homes GROUP BY area, postcode
)
SELECT *, CASE WHEN postcode <> 'unknown' THEN 1 + (
              SELECT count(*) FROM districts other
              WHERE other.area = own.area AND other.postcode <> 'unknown'
                AND other.median_price > own.median_price
          ) END::INTEGER AS price_rank
FROM districts own
