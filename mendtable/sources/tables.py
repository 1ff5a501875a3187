"""Typed Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mendtable.session import table_path
from mendtable.sources.schemas import BY_NAME


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in order, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read one input table by name from a folder of ``<name>.parquet`` files."""
    df = spark.read.parquet(table_path(sf_dir, name))
    schema = BY_NAME.get(name)
    return conform(df, schema) if schema is not None else df


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    df.write.mode(mode).parquet(path)
    return path


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """CSV with a header row and no index; quotes doubled inside quoted fields."""
    (df.write.mode(mode).option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "").option("emptyValue", '""').csv(path))
    return path
