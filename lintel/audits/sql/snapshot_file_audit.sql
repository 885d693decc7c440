WITH expected AS (
    SELECT snapshot_date || '/' || area || '/' || search_id || '.parquet' AS object_key, count(*) AS n
    FROM daily_listings GROUP BY object_key
), present AS (
    SELECT * FROM bucket_objects WHERE NOT starts_with(object_key, 'lake/')
)
SELECT object_key,
       CASE WHEN size_bytes IS NULL THEN 'missing' WHEN n IS NULL THEN 'unexpected'
            WHEN size_bytes = 0 THEN 'empty' END AS problem,
       size_bytes, coalesce(n, 0) AS n_rows
FROM expected FULL JOIN present USING (object_key)
WHERE problem IS NOT NULL
