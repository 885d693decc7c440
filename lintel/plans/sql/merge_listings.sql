SELECT *, false AS inserted FROM lake_listings
UNION ALL
SELECT *, true FROM ${sources/sink_create_table} ANTI JOIN lake_listings USING (finger_print)
