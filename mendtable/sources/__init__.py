"""Readers and writers: typed Parquet tables, CSV exports, zipped CSV archives."""
