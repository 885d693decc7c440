WITH one_sided AS (
    (SELECT * FROM lake_listings EXCEPT SELECT * FROM warehouse_listings)
    UNION ALL
    (SELECT * FROM warehouse_listings EXCEPT SELECT * FROM lake_listings)
), counted AS (
    SELECT finger_print, count(*) FILTER (in_lake) AS n_lake, count(*) FILTER (NOT in_lake) AS n_warehouse
    FROM (
        SELECT finger_print, true AS in_lake FROM lake_listings
        UNION ALL SELECT finger_print, false FROM warehouse_listings
    ) GROUP BY finger_print
), judged AS (
    SELECT finger_print,
           CASE WHEN n_warehouse = 0 THEN 'missing'
                WHEN n_lake = 0 THEN 'extra'
                WHEN EXISTS (
                    SELECT 1 FROM one_sided
                    WHERE one_sided.finger_print IS NOT DISTINCT FROM counted.finger_print
                ) THEN 'different'
                WHEN n_lake <> n_warehouse THEN 'copies' END AS status,
           n_lake, n_warehouse
    FROM counted
)
SELECT * FROM judged WHERE status IS NOT NULL
