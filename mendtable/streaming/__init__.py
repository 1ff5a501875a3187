"""Structured Streaming jobs: incremental ETL, de-duplicated ingest, upserts, user state."""
