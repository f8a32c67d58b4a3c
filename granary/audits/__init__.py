"""Read-only data quality checks and summaries for the object store, notification queue and loaded tables."""
