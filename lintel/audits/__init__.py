"""Read-only audits of data quality and ingestion jobs. Each audit returns its findings."""
