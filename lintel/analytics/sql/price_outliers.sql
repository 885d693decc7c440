WITH centred AS (
    SELECT id, area, bedrooms, price, median(price::DOUBLE) OVER peers AS median_price
    FROM ${operators/current_prices}
    WINDOW peers AS (PARTITION BY area, bedrooms)
    QUALIFY count(*) OVER peers >= 5
)
SELECT *, median(abs(price - median_price)) OVER (PARTITION BY area, bedrooms) AS mad,
       CASE WHEN price > median_price THEN 'high' ELSE 'low' END AS direction
FROM centred
QUALIFY mad > 0 AND abs(price - median_price) > 5 * mad
