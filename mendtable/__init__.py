"""mendtable: profile, clean, impute and score messy tables with Spark.

Every public function maps DataFrames to DataFrames (or writes tables) and keeps the
heavy work inside Spark: aggregates, joins, windows and Spark ML.  Only model-sized
values (statistics, bin edges, coefficients) are brought back to the driver.
"""

__version__ = "0.1.0"
