WITH finds AS (
    SELECT * FROM (SELECT DISTINCT search_id, id FROM daily_listings)
    QUALIFY count(*) OVER (PARTITION BY id) <= 20
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY search_id) AS n FROM finds
)
SELECT a.search_id AS search_a, b.search_id AS search_b, a.n AS n_a, b.n AS n_b,
       count(*) AS n_shared, count(*) / least(a.n, b.n) AS overlap
FROM sized a JOIN sized b ON a.id = b.id AND a.search_id < b.search_id
GROUP BY a.search_id, b.search_id, a.n, b.n
