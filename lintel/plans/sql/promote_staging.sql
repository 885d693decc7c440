WITH staging AS (SELECT DISTINCT * FROM ${plans/job_load_staging})
SELECT * FROM ${sources/sink_ensure_table} ANTI JOIN staging USING (finger_print)
UNION ALL
SELECT * FROM staging
