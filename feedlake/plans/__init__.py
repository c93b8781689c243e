"""Jobs that load persisted tables: ingestion, the hourly cycle, initial loads and incremental loads."""
