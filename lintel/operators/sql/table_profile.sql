SELECT table_name, n_rows, count(*)::INTEGER AS n_columns,
       list(column_name ORDER BY ordinal_position) AS column_names
FROM (
    SELECT 'daily_listings' AS table_name, count(*) AS n_rows FROM daily_listings
    UNION ALL SELECT 'lake_listings', count(*) FROM lake_listings
    UNION ALL SELECT 'warehouse_listings', count(*) FROM warehouse_listings
) JOIN information_schema.columns USING (table_name)
GROUP BY table_name, n_rows
