"""Prepare a training corpus from raw documents in five stages.

Each stage takes the documents that the one before kept, as a Parquet table in the shared folder:

1. quality: drop toxic and poor documents, by a model fitted on the labelled ones;
2. near duplicates: keep one document of each group whose word shingles agree by 80% or more;
3. benchmark overlap: drop documents that hold benchmark passages;
4. mixture: repeat or cut sources to reach the target weights;
5. shards: give each document a shard and a place in it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendtable.llm import decontaminate, jaccard_join, jobs, mixture, quality, sharding
from mendtable.llm.common import delete_table, scratch, stored
from mendtable.session import run_dir, table_path


#: Marks the column of keys in a table's schema, which Parquet files keep.
KEY = {"unique_row_key": True}


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a stored column of unique keys, since doc_id may repeat or be null, and its name."""
    for field in docs.schema:
        if field.metadata == KEY:
            return docs, field.name
    name = "row_key"
    while name in docs.columns:
        name += "_"
    return stored(docs.withColumn(name, F.monotonically_increasing_id().alias(name, metadata=KEY)), "keyed"), name


def _without(docs: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose key is a doc_id in ``dropped``."""
    return docs.join(dropped.select(F.col("doc_id").alias(key)), key, "left_anti").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic or poor than good.  Without labels, all stay."""
    (docs, key), labels = _keyed(docs), spark.read.parquet(table_path(sf_dir, "labels"))
    scored = quality.fit_grades(quality.rate(docs, labels)).score(docs.withColumn("doc_id", F.col(key)))
    return _without(docs, key, scored.where("top_probability < 0.5"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep one row: that with the smallest id, or any if all ids are null."""
    docs, key = _keyed(docs)
    found = jaccard_join.near_duplicates(docs.withColumn("doc_id", F.col(key))).select(F.col("doc_id").alias(key), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(key).alias("key")))
    kept = found.join(docs.select(key, "doc_id"), key).groupBy("component_id").agg(first.alias("first"))
    return docs.join(kept.select(F.col("first.key").alias(key)), key, "left_semi").select(docs.columns)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up 5% or more of the words."""
    (docs, key), benchmark = _keyed(docs), spark.read.parquet(table_path(sf_dir, "benchmark"))
    return _without(docs, key, decontaminate.contamination(docs.withColumn("doc_id", F.col(key)), benchmark).where("contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or cut sources to the target weights; a document occurs once for each epoch it is in.

    Documents are drawn by id and text, so those that share an id or have none are drawn one by one, and the
    draw doesn't depend on how the rows are stored.
    """
    docs = docs.drop(*[field.name for field in docs.schema if field.metadata == KEY])
    drawn = docs.select(F.struct("*").alias("row"), "text", "lang", "source", F.xxhash64("doc_id", "text").alias("doc_id"))
    return mixture.mix(drawn, jobs.source_domain(), jobs.MIX_WEIGHTS).select("doc.row.*")


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The shard and slot of each row."""
    return sharding.assign_shards(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark overlap", drop_benchmarks),
    ("mixture", mix_sources),
    ("shards", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``.

    The result is a stored table.  What the stages wrote on the way is deleted as soon as the next has read it.
    """
    docs, last = spark.read.parquet(table_path(sf_dir, "documents")), None
    for name, stage in STAGES:
        path = run_dir(spark, name.replace(" ", "_"))
        with scratch(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        if last:
            delete_table(spark, last)
        docs, last = spark.read.parquet(path), path
    return docs
