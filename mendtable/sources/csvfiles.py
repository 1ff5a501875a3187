"""CSV and zipped-CSV readers with declared schemas and per-column null tokens."""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import islice

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tokens that mean "missing" in numeric columns of on-time CSV exports.
NUMERIC_NULL_TOKENS = ["", "NA", "N/A", "NULL", "NaN"]


def read_csv_typed(spark: SparkSession, path: str | Sequence[str], schema: T.StructType,
                   numeric_null_tokens: Sequence[str] = NUMERIC_NULL_TOKENS, multiline: bool = False) -> DataFrame:
    """Read CSV by header name into the declared columns and types.

    Every field is first read as text, so column order and extra columns do not matter.
    An unquoted empty field is null in every column; the other tokens are null only in
    numeric columns, so a text value such as the carrier code 'NA' survives.
    """
    raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", multiline)
           .option("inferSchema", False).option("mode", "FAILFAST").csv(path))
    out = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.NumericType):
            c = F.when(c.isin(list(numeric_null_tokens)), F.lit(None)).otherwise(c).cast(f.dataType)
        elif not isinstance(f.dataType, T.StringType):
            c = c.cast(f.dataType)
        out.append(c.alias(f.name))
    return raw.select(*out)


def read_csv_exact(spark: SparkSession, path: str | Sequence[str], schema: T.StructType,
                   multiline: bool = True) -> DataFrame:
    """Read CSV by header where only an unquoted empty field is null (a quoted one is '').

    The null mark is a character that no text holds, so that it can't be taken for an empty text.
    """
    raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", multiline)
           .option("nullValue", "\0").option("emptyValue", "").option("mode", "FAILFAST").csv(path))
    return raw.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def read_interactions_csv(spark: SparkSession, path: str | Sequence[str], schema: T.StructType,
                          time_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Read the interaction log; text times become timestamps without zone.

    A time that is not valid fails the job instead of becoming null.
    """
    raw = read_csv_exact(spark, path, T.StructType([
        T.StructField(f.name, T.StringType() if f.name == "ts" else f.dataType) for f in schema.fields]))
    ts = F.col("ts")
    parsed = F.when(ts.isNotNull() & F.try_to_timestamp(ts, F.lit(time_format)).isNull(),
                    F.raise_error(F.concat(F.lit("unparsable time: "), ts))
                    ).otherwise(F.to_timestamp_ntz(ts, F.lit(time_format)))
    return raw.withColumn("ts", parsed.cast("timestamp_ntz")).select(*[f.name for f in schema.fields])


def read_zipped_csv(spark: SparkSession, path: str, schema: T.StructType, glob: str = "*.zip") -> DataFrame:
    """Read CSV files packed in zip archives by header name into declared types; text is kept exactly.

    Each packed file is one task's work, so a large archive of many files spreads over the cluster.  Tasks
    unpack and parse as a stream, and hold only the rows of one batch.  Archives may lie on any file system
    that Arrow can open.  Columns that a file lacks are null.
    """
    columns = schema.fieldNames()

    def members(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for archives in batches:
            for path in archives["path"]:
                with _archive(path) as archive:
                    yield pd.DataFrame([(path, m.filename) for m in archive.infolist() if m.filename.lower().endswith(".csv")],
                                       columns=["path", "member"], dtype=object)

    def parse(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for found in batches:
            for path, member in found[["path", "member"]].itertuples(index=False):
                with _archive(path) as archive, archive.open(member) as packed:
                    yield from _csv_batches(io.TextIOWrapper(packed, "utf-8-sig", newline=""), columns)

    # Only paths are read here, not what the files hold.
    archives = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path")
    found = archives.mapInPandas(members, "path string, member string").collect()
    # Spark gives each task an equal run of the list.
    tasks = spark.createDataFrame(found, "path string, member string").repartitionByRange(max(1, len(found)), "path", "member")
    parsed = tasks.mapInPandas(parse, T.StructType([T.StructField(c, T.StringType()) for c in columns]))
    return parsed.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


@contextmanager
def _archive(path: str) -> Iterator[zipfile.ZipFile]:
    """A zip archive opened in place: only the parts that are asked for are read."""
    store, place = fs.FileSystem.from_uri(path)
    with store.open_input_file(place) as file:
        # The zip reader looks for marks before the start of tiny files, which only those in memory allow.
        with zipfile.ZipFile(io.BytesIO(file.read()) if file.size() < 100 else file) as archive:
            yield archive


def _csv_batches(text: io.TextIOBase, columns: Sequence[str], rows_per_batch: int = 10_000) -> Iterator[pd.DataFrame]:
    """The named columns of a CSV file as text, some rows at a time; only an unquoted empty field is null."""
    lines = csv.reader(text, quoting=csv.QUOTE_NOTNULL)
    place = {name: i for i, name in enumerate(next(lines, []))}
    picked = ([row[place[c]] if place.get(c, len(row)) < len(row) else None for c in columns] for row in lines if row)
    while rows := list(islice(picked, rows_per_batch)):
        yield pd.DataFrame(rows, columns=columns, dtype=object)
