SELECT id || price AS finger_print, id, price, count(*) OVER (PARTITION BY id || price) AS n_pairs,
       lake.id IS NOT NULL AS in_lake, daily.id IS NOT NULL AS in_daily
FROM (SELECT DISTINCT id, price FROM lake_listings) lake
FULL JOIN (SELECT DISTINCT id, price FROM daily_listings) daily USING (id, price)
QUALIFY n_pairs > 1
