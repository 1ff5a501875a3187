"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mendtable.session import delete_table, run_dir


def ascii_lower(text: str | Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


#: The folder of the innermost :func:`scratch`.
_SCRATCH: ContextVar[str | None] = ContextVar("scratch", default=None)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that :func:`stored` writes inside this block when it ends.

    Results that rest on them must be written before.
    """
    folder = run_dir(spark, "scratch")
    token = _SCRATCH.set(folder)
    try:
        yield
    finally:
        _SCRATCH.reset(token)
        delete_table(spark, folder)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later steps then neither recompute it nor depend on the executors that made it.
    """
    path = run_dir(df.sparkSession, name)
    if (folder := _SCRATCH.get()) is not None:
        path = f"{folder}/{name}-{path.rsplit('/', 1)[-1]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Hint a broadcast when ``df`` has at most ``max_rows`` (short) rows, else leave the join to shuffle."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
