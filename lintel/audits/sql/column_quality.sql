WITH cells AS (
    SELECT snapshot_date,
           unnest(['id', 'listing_title', 'description', 'listed_date', 'address', 'terms',
                   'price', 'bedrooms', 'bathrooms', 'livingrooms']) AS column_name,
           unnest([id, listing_title, description, listed_date, address, terms, price::VARCHAR,
                   bedrooms::VARCHAR, bathrooms::VARCHAR, livingrooms::VARCHAR]) AS content,
           unnest(['', '', '', '', '', '[]', '0', '0', '0', '0']) AS placeholder
    FROM daily_listings
)
SELECT snapshot_date, column_name, count(*) AS n_rows, count(*) - count(content) AS n_null,
       count(*) FILTER (content = placeholder) AS n_default,
       max(strlen(content)) FILTER (placeholder <> '0') AS max_bytes,
       count(*) FILTER (strlen(content) > 255) AS n_too_long
FROM cells GROUP BY snapshot_date, column_name
