"""End-to-end jobs over the input tables.  Each public job takes (spark, data_dir)."""
