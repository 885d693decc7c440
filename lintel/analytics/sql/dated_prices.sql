SELECT DISTINCT *, date_trunc('month', try_cast(listed_date AS DATE))::DATE AS month_start
FROM lake_listings
WHERE price > 0 AND regexp_full_match(listed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND listed_date >= '0001' AND try_cast(listed_date AS DATE) IS NOT NULL
