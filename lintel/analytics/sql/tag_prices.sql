WITH homes AS (
    SELECT id, terms, price / avg(price) OVER (PARTITION BY area, bedrooms) AS relative_price,
           '(?s:''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*")' AS item
    FROM ${operators/current_prices}
), quoted AS (
    SELECT id, relative_price, unnest(regexp_extract_all(terms, item)) AS tag
    FROM homes WHERE regexp_full_match(terms, '\[' || item || '(, ' || item || ')*\]')
), tags AS (
    SELECT DISTINCT id, relative_price, trim(lower(array_to_string([
        CASE piece WHEN '\n' THEN chr(10) WHEN '\r' THEN chr(13) WHEN '\t' THEN chr(9) ELSE piece[-1] END
        FOR piece IN regexp_extract_all(tag[2:-2], '(?s)\\?.')
    ], '')), ' ') AS tag
    FROM quoted
)
SELECT tag, count(*) AS n_listings, avg(relative_price) AS premium FROM tags WHERE tag <> '' GROUP BY tag
