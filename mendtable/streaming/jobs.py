"""Streaming jobs over files landing in a folder.

Each job reads its source with a declared schema, keeps its progress in a checkpoint
folder, and drains what is available (``availableNow``) before returning, so it can be
run on a schedule and resumes where it stopped.  File sinks commit each micro-batch
exactly once; the upserting jobs merge idempotently, so a replayed batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from mendtable.plans.flights import analysis_columns
from mendtable.plans.quakes import merge_latest
from mendtable.plans.recommend import QUALIFYING, item_texts, profiles_from_history
from mendtable.sources import schemas, versioned


#: How many landed files one batch takes at most.
FILES_PER_BATCH = 100

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Let queries started here keep their state in RocksDB, so that it may outgrow the executors' memory."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def _source(spark: SparkSession, folder: str, schema, glob: str, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(schema).option("pathGlobFilter", glob)
            .option("maxFilesPerTrigger", files_per_batch).parquet(folder))


def flight_etl_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                      glob: str = "*.parquet", files_per_batch: int = FILES_PER_BATCH) -> None:
    """Append the analysis columns of every landed flight row to ``output``."""
    stream = _source(spark, source, schemas.FLIGHTS, glob, files_per_batch)
    q = (analysis_columns(stream).writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start(output))
    q.awaitTermination()


def interactions_ingest_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                               glob: str = "*.parquet", files_per_batch: int = FILES_PER_BATCH) -> None:
    """Append each distinct interaction row once, however late its repeats arrive.

    The rows already seen live in the streaming de-duplication state in the checkpoint;
    no watermark is set because a repeat may come at any delay.
    """
    stream = _source(spark, source, schemas.INTERACTIONS, glob, files_per_batch)
    with _state_on_disk(spark):
        q = (stream.dropDuplicates(stream.columns).writeStream.format("parquet")
             .option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start(output))
        q.awaitTermination()


def quakes_upsert_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                         glob: str = "*.parquet", files_per_batch: int = FILES_PER_BATCH) -> None:
    """Upsert each batch into the catalogue: a row is replaced only by a later revision."""
    stream = _source(spark, source, schemas.QUAKES, glob, files_per_batch)

    def merge(batch: DataFrame, _batch_id: int) -> None:
        versioned.upsert(spark, table, batch, merge_latest, "quake_id")

    q = (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


#: What the history keeps of an event: its place in time, and all its columns as text to tell repeats apart.
EVENT = ["ts", "item_id", "event_type", "event"]


def last_events(rows: pd.DataFrame, n: int) -> pd.DataFrame:
    """Each user's last ``n`` distinct events.  A user without any keeps an empty row, so as to stay known."""
    rows = rows.drop_duplicates()
    real = rows["event"].notna().rename("real")
    order = pd.concat([rows, real], axis=1).sort_values(["real", *EVENT], na_position="first").index
    return rows.loc[order].groupby("user_id", dropna=False, sort=False).tail(n)


def by_time(event: tuple) -> list[tuple]:
    """Sort key of an event in the order of ``last_events``; missing values come first."""
    return [(True, v) if isinstance(v, str) else (False, "") for v in event]


def user_histories(interactions: DataFrame, n: int = 3) -> DataFrame:
    """(user_id, history) of the users with new rows in a stream: the items of their last ``n`` events.

    Events count if they show interest.  They take their place by time, however late they arrive.  Each
    user's state holds ``n`` events.  Tasks drop all but ``n`` events of a user in each batch of rows before
    the exchange, so a user with very many events costs little.
    """
    counts = F.col("event_type").isin(QUALIFYING)
    rows = interactions.select("user_id", *[F.when(counts, c).alias(name) for name, c in {
        "ts": F.col("ts").cast("string"), "item_id": F.col("item_id"), "event_type": F.col("event_type"),
        "event": F.to_json(F.struct(*interactions.columns))}.items()])

    def shorten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield last_events(rows.reset_index(drop=True), n)

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        events = set(zip(*state.get, strict=True)) if state.exists else set()
        for rows in batches:
            events.update(rows.loc[rows["event"].notna(), EVENT].itertuples(index=False, name=None))
            events = set(sorted(events, key=by_time)[-n:])
        known = sorted(events, key=by_time)
        state.update(tuple([e[i] for e in known] for i in range(len(EVENT))))
        yield pd.DataFrame({"user_id": [key[0]], "history": [[e[1] for e in known]]})

    return rows.mapInPandas(shorten, rows.schema).groupBy("user_id").applyInPandasWithState(
        update, "user_id string, history array<string>", ", ".join(f"{c} array<string>" for c in EVENT),
        "update", GroupStateTimeout.NoTimeout)


def replace_users(current: DataFrame | None, new: DataFrame) -> DataFrame:
    """The rows of ``new``, and those of ``current`` whose user has none there."""
    if current is None:
        return new
    users = new.select(F.col("user_id").alias("__user"))
    return current.join(users, F.col("user_id").eqNullSafe(F.col("__user")), "left_anti").unionByName(new)


def user_history_stream(spark: SparkSession, source: str, catalog: DataFrame, user_table: str, checkpoint: str,
                        glob: str = "*.parquet", files_per_batch: int = FILES_PER_BATCH) -> None:
    """Keep the last events and the profile text of each user current.

    The events are the stream's own state.  A batch touches only its users and their buckets of ``user_table``.
    """
    stream = _source(spark, source, schemas.INTERACTIONS, glob, files_per_batch)
    texts = item_texts(catalog)

    def update(batch: DataFrame, _batch_id: int) -> None:
        batch.persist()
        events = batch.select("user_id", F.posexplode("history").alias("__o", "item_id"))
        profiles = profiles_from_history(batch.select("user_id"), events, texts)
        versioned.upsert(spark, user_table, profiles, replace_users, "user_id")
        batch.unpersist()

    with _state_on_disk(spark):
        q = (user_histories(stream).writeStream.foreachBatch(update).outputMode("update")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        q.awaitTermination()
