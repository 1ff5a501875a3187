"""Exact top-k search by inner product with a pivot-distance index.

One more coordinate gives all vectors the same length, so that the largest inner product is the smallest
distance.  Each vector is keyed by its nearest pivot and its distance from it, which puts it into a ring
around the pivot.  A query first searches the ring it would lie in.  By the triangle inequality, a ring
whose distances differ too much from the query's own can't hold a better row, so only the others follow.
Pivots and ring edges come from a bounded sample.  Every row is indexed, and the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mendtable.llm.common import stored


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0))


@dataclass
class Rings:
    """Pivots, and the distances that part the rings around each."""

    width: int
    longest: float
    pivots: np.ndarray
    edges: np.ndarray

    def levelled(self, vectors: pd.Series) -> np.ndarray:
        """Vectors padded to one width, with the coordinate that gives them all the same length."""
        rows = np.zeros((len(vectors), self.width + 1))
        for row, v in zip(rows, vectors, strict=True):
            row[:len(v)] = v
        rows[:, -1] = np.sqrt(np.maximum(self.longest - (rows * rows).sum(1), 0))
        return rows

    def place(self, vectors: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's ring and its distance from the ring's pivot."""
        apart = _distances(self.levelled(vectors), self.pivots)
        pivot = apart.argmin(1)
        distance = apart[np.arange(len(apart)), pivot]
        return pivot * (self.edges.shape[1] + 1) + (distance[:, None] > self.edges[pivot]).sum(1), distance


def _fit_rings(sample: pd.Series, width: int, longest: float, pivots: int, rings: int) -> Rings:
    """A few k-means steps for the pivots, then equal shares of the sample for each pivot's rings."""
    found = Rings(width, longest, np.zeros((1, width + 1)), np.zeros((1, rings - 1)))
    rows = found.levelled(sample)
    found.pivots = rows[np.random.default_rng(0).permutation(len(rows))[:pivots]]
    for _ in range(5):
        own = _distances(rows, found.pivots).argmin(1)
        found.pivots = np.array([rows[own == p].mean(0) if (own == p).any() else found.pivots[p] for p in range(len(found.pivots))])
    apart = _distances(rows, found.pivots)
    own, steps = apart.argmin(1), np.arange(1, rings) / rings
    found.edges = np.array([np.quantile(apart[own == p, p], steps) if (own == p).any() else np.zeros(rings - 1) for p in range(len(found.pivots))])
    return found


def _search(index: DataFrame, asked: DataFrame, k: int, part_rows: int) -> DataFrame:
    """The ``k`` best rows for each asked (query_id, q, ring) in each part of the ring, own row left out."""
    sizes = index.groupBy("ring").agg(F.ceil(F.count("*") / part_rows).alias("parts"))
    loads = asked.groupBy("ring").agg(F.ceil(F.count("*") / part_rows).alias("loads"))
    shape = stored(sizes.join(loads, "ring"), "shape")  # a row for each ring
    held = (index.join(F.broadcast(shape), "ring").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
            .withColumn("load", F.explode(F.sequence(F.lit(0), F.col("loads") - 1))).select("ring", "part", "load", "vec_id", "v"))
    asks = (asked.join(F.broadcast(shape), "ring").withColumn("load", F.pmod(F.xxhash64("query_id"), "loads"))
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select("ring", "part", "load", "query_id", "q"))

    def best(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or rows.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        rows = rows.sort_values("vec_id")
        width = max(max(map(len, queries["q"])), max(map(len, rows["v"])))
        q, v = (np.array([np.pad(x, (0, width - len(x))) for x in c]) for c in (queries["q"], rows["v"]))
        # Doubles hold these products exactly below 2^53, and multiply much faster than integers.
        exact = np.sqrt(float((q.astype(float)**2).sum(1).max())) * np.sqrt(float((v.astype(float)**2).sum(1).max())) < 2**52
        scores = (q.astype(float) @ v.T.astype(float)).astype(np.int64) if exact else q @ v.T
        ids, own = rows["vec_id"].to_numpy(), queries["query_id"].to_numpy()
        first = np.argsort(-scores, axis=1, kind="stable")[:, :k + 1]
        out = pd.DataFrame({"query_id": np.repeat(own, first.shape[1]), "vec_id": ids[first].ravel(),
                            "score": np.take_along_axis(scores, first, 1).ravel()})
        out = out[out["query_id"] != out["vec_id"]]
        return out[out.groupby("query_id").cumcount() < k]

    keys = ["ring", "part", "load"]
    return asks.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(best, "query_id long, vec_id long, score long")


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, pivots: int = 16, rings: int = 4,
          sample_rows: int = 10_000, part_rows: int = 4096) -> DataFrame:
    """query_id, rank (from 1), vec_id, score: the ``k`` rows with the highest inner products for each query.

    ``vectors`` has a unique vec_id and an embedding, whose components x count as floor(scale * x).
    ``is_query`` marks the rows to search for; each is compared with all rows but itself.  Ties go to the smaller vec_id.
    Embeddings that are null or hold null, NaN or infinite components take no part.  Shorter ones count as
    padded with zeros.  A query gets fewer than ``k`` rows only if there are no more.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
    rows = stored(rows.select("vec_id", is_query.alias("is_query"), whole.alias("v")), "vectors")
    length = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    n, width, longest = rows.agg(F.count("*"), F.max(F.size("v")), F.max(length)).first()
    sample = rows.where(F.pmod(F.xxhash64("vec_id", F.lit(3)), F.lit(2**20)) <= min(1.0, sample_rows / max(n, 1)) * 2**20).select("v").toPandas()["v"]
    if sample.empty:
        sample = pd.Series([np.zeros(1)])
    fitted = _fit_rings(sample, width or 1, longest or 0.0, pivots, rings)
    held = vectors.sparkSession.sparkContext.broadcast(fitted)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ring, distance = held.value.place(batch["v"])
            yield batch.assign(ring=ring, distance=distance)

    index = stored(rows.mapInPandas(place, "vec_id long, is_query boolean, v array<long>, ring int, distance double"), "rings")
    queries = stored(index.where("is_query").select(F.col("vec_id").alias("query_id"), F.col("v").alias("q"), "ring"), "queries")
    home = stored(_search(index, queries, k, part_rows), "home")

    # At most pivots * rings rows.
    spans = index.groupBy("ring").agg(F.min("distance").alias("low"), F.max("distance").alias("high")).toPandas()

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rings_, low, high = (spans[c].to_numpy() for c in ("ring", "low", "high"))
        for batch in batches:
            levelled = held.value.levelled(batch["q"])
            apart = _distances(levelled, held.value.pivots)[:, rings_ // rings]
            least = np.maximum(np.maximum(apart - high, low - apart), 0)
            # A row beats score s only within this distance.  The margin covers rounding.
            reach = np.sqrt(np.maximum(2 * held.value.longest - 2 * batch["score"].fillna(-np.inf).to_numpy(float), 0))
            query, ring = np.nonzero((least <= reach[:, None] + 1e-6 * (1 + np.sqrt(held.value.longest)))
                                     & (rings_ != batch["ring"].to_numpy()[:, None]))
            yield pd.DataFrame({"query_id": batch["query_id"].to_numpy()[query], "q": batch["q"].to_numpy()[query], "ring": rings_[ring]})

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    kth = home.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == k).select("query_id", "score")
    more = queries.join(kth, "query_id", "left").mapInPandas(expand, "query_id long, q array<long>, ring int")
    found = home.union(_search(index, stored(more, "expanded"), k, part_rows))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
