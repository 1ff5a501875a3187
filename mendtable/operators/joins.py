"""Joins whose hot keys are shared among tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shared_join(left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_part: int = 10_000) -> DataFrame:
    """Inner join on ``keys``, which both sides name alike.

    The right rows of a key that has more than ``rows_per_part`` of them are dealt into parts, and its left
    rows are repeated for each part.  So no task meets all pairs of a hot key.  Both sides are exchanged, never
    broadcast: rows that an ``explode`` has repeated are far more than Spark expects from the size of their files.
    """
    keys = list(keys)
    parts = (right.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / rows_per_part).alias("__parts")).where("__parts > 1"))
    own = F.coalesce("__parts", F.lit(1))
    dealt = right.join(parts, keys, "left").withColumn("__part", F.pmod(F.xxhash64(*right.columns), own)).drop("__parts")
    repeated = left.join(parts, keys, "left").withColumn("__part", F.explode(F.sequence(F.lit(0).cast("long"), own - 1))).drop("__parts")
    return repeated.join(dealt.hint("merge"), [*keys, "__part"]).drop("__part")
