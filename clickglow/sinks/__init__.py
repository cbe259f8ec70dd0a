"""Output sinks: idempotent Parquet table writers and the serving store."""
