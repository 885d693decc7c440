WITH days AS (
    SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE AS as_of
    FROM daily_listings
), taken AS (
    SELECT as_of, daily_listings.*
    FROM days JOIN daily_listings ON snapshot_date BETWEEN as_of - 13 AND as_of
    WHERE isodow(as_of) = 7
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY as_of, search_id)
), kept AS (
    SELECT * FROM taken
    QUALIFY row_number() OVER (PARTITION BY as_of, area, id ORDER BY snapshot_date DESC, row_id DESC) = 1
)
SELECT as_of, area, count(*) AS n_listings, count(*) FILTER (price > 0) AS n_priced,
       median(price::DOUBLE) FILTER (price > 0) AS median_price
FROM kept GROUP BY as_of, area
