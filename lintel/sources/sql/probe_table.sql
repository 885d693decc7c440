SELECT CASE WHEN count(*) > 0 THEN 'populated' ELSE 'empty' END AS status,
       least(count(*), 5) AS n_probed,
       count(*) AS n_rows,
       ['id', 'listing_title', 'description', 'listed_date', 'address', 'price', 'bedrooms',
        'bathrooms', 'livingrooms', 'terms', 'finger_print'] AS column_names
FROM ${plans/job_load_staging}
