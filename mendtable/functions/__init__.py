"""Column expressions: built-in Spark functions composed into the cleaning rules."""
