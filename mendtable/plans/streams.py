"""Streaming jobs run over a folder of input tables; each returns the table it keeps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mendtable.session import run_dir, table_path
from mendtable.sources import versioned
from mendtable.sources.tables import read_table
from mendtable.streaming import jobs


def landing(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """(folder, file pattern) of a table's files: its own folder, or a single file beside other tables."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    folder = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory()
    return (path.toString(), "*.parquet") if folder else (data_dir, path.getName())


def flights_stream_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "flights_stream_etl")
    source, glob = landing(spark, data_dir, "flights")
    jobs.flight_etl_stream(spark, source, f"{out}/table", f"{out}/checkpoint", glob=glob)
    return spark.read.parquet(f"{out}/table")


def interactions_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "interactions_stream_ingest")
    source, glob = landing(spark, data_dir, "interactions")
    jobs.interactions_ingest_stream(spark, source, f"{out}/events", f"{out}/checkpoint", glob=glob)
    return spark.read.parquet(f"{out}/events")


def quakes_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "quakes_stream_upsert")
    source, glob = landing(spark, data_dir, "quakes")
    jobs.quakes_upsert_stream(spark, source, f"{out}/catalogue", f"{out}/checkpoint", glob=glob)
    return versioned.read(spark, f"{out}/catalogue")


def streaming_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "streaming_user_history")
    source, glob = landing(spark, data_dir, "interactions")
    jobs.user_history_stream(spark, source, read_table(spark, data_dir, "catalog"), f"{out}/users",
                             f"{out}/checkpoint", glob=glob)
    return versioned.read(spark, f"{out}/users")
