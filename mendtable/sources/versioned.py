"""Stored tables that merges change in part, each change by one atomic commit.

The rows lie in buckets by a hash of the table's key.  A merge reads and rewrites only the
buckets that its updates fall into; the others keep their files.  New files go to a folder of
their own.  Then a small commit file, which names the folder of each bucket, is moved into place,
and readers take the newest one.  So a merge that dies half-way changes nothing.

One writer at a time may change a table.  Choose the number of ``buckets`` so that one holds up to
a few gigabytes.  It is fixed when the table is created.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "__bucket"

#: Bucket folders written by this process, which it may delete once they are replaced.
_written: set[str] = set()


def _path(spark: SparkSession, path: str):
    """The file system of ``path`` and the path as its object."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def _names(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _path(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def versions(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the table's commits."""
    return [int(n[:-5]) for n in _names(spark, f"{table}/commits") if n.endswith(".json") and n[:-5].isdigit()]


def _commit_path(table: str, version: int) -> str:
    return f"{table}/commits/{version:08d}.json"


def _load(spark: SparkSession, table: str, version: int) -> dict:
    text = spark.read.text(_commit_path(table, version), wholetext=True).first()[0]
    return json.loads(text)


def _save(spark: SparkSession, table: str, version: int, commit: dict) -> None:
    fs, unfinished = _path(spark, f"{table}/commits/{uuid.uuid4().hex}.unfinished")
    out = fs.create(unfinished)
    out.write(bytearray(json.dumps(commit).encode()))
    out.close()
    place = _path(spark, _commit_path(table, version))[1]
    if fs.exists(place) or not fs.rename(unfinished, place):
        raise RuntimeError(f"another writer has changed {table}")


def _rows(spark: SparkSession, commit: dict, buckets: set[str] | None = None) -> DataFrame:
    """The rows of some buckets, or of all; columns that a later merge added are null in older files."""
    schema = T.StructType.fromJson(commit["schema"])
    folders = [f for b, f in commit["folders"].items() if buckets is None or b in buckets]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read(spark: SparkSession, table: str) -> DataFrame | None:
    """The table as last committed; None if there is none."""
    found = versions(spark, table)
    return _rows(spark, _load(spark, table, found[-1])) if found else None


def upsert(spark: SparkSession, table: str, updates: DataFrame, merge: Callable[[DataFrame | None, DataFrame], DataFrame],
           key: str, buckets: int = 32) -> int:
    """Commit ``merge(current, updates)`` and return the number of the commit.

    ``merge`` gets the rows of all buckets that hold a key of ``updates`` (None for a new table) and
    returns what they become.  It must keep each row's ``key``, and rows of other keys as they are.
    """
    table = table.rstrip("/")
    found = versions(spark, table)
    old = _load(spark, table, found[-1]) if found else {"buckets": buckets, "key": key, "folders": {}}
    if old["key"] != key:
        raise ValueError(f"{table} is kept by {old['key']}, not by {key}")
    bucket = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(old["buckets"])).cast("int")
    touched = {str(r[0]) for r in updates.select(bucket).distinct().collect()}
    merged = merge(_rows(spark, old, touched) if found else None, updates)
    folder = f"{table}/data/{uuid.uuid4().hex}"
    # Rebalancing gives each bucket few files, and splits one that is far larger than the others.
    merged.withColumn(BUCKET, bucket).hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(folder)
    new = {n.split("=")[1]: f"{folder}/{n}" for n in _names(spark, folder) if n.startswith(BUCKET)}
    if found and not new.keys() <= touched:
        raise ValueError("the merge changed keys")
    kept = {b: f for b, f in old["folders"].items() if b not in touched}
    version = found[-1] + 1 if found else 1
    _save(spark, table, version, {**old, "schema": merged.schema.jsonValue(), "folders": kept | new})
    _written.update(new.values())
    if len(found) > 1:
        # The last two commits stay readable, for queries that have already begun.
        before = set(_load(spark, table, found[-2])["folders"].values())
        for path in (before - set(old["folders"].values())) & _written:
            fs, p = _path(spark, path)
            fs.delete(p, True)
            _written.discard(path)
    return version
