"""Exact near-duplicate join on word-shingle sets, pruned by signature trees.

Texts with equal shingle sets share one representative.  Two sets that reach the threshold must share one
of their first (1 - threshold) shingles in any fixed order (prefix filter), so representatives that share
such a shingle meet in a block.  The order puts shingles that many of the texts hold last, so that
boilerplate lines don't fill blocks.  It affects speed only: any order finds every link.

Within a block, a tree holds OR-combined bitmaps and size ranges of its sets.  Walking the tree against
itself drops pairs of nodes whose largest possible overlap is too small, and the pairs left are counted
exactly.  A block gives only the links that join its sets into components, never all pairs.  Large blocks
are cut into chunks, and each pair of chunks is a task of its own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mendtable.llm.common import small, stored
from mendtable.llm.components import connected_components
from mendtable.llm.shingles import shingle_set

#: Children of a tree node.
FAN_OUT = 8

#: Bits of a shingle by which texts are counted.
COUNTED_BITS = 22

#: Bits of a shingle by which texts meet.  If two shingles agree in them, their texts meet without need, but no link is lost.
MET_BITS = 40


def _least_overlap(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Smallest overlap with which sets of sizes a and b reach the threshold."""
    return -(-percent * (a + b) // (100 + percent))


def packed(counts: np.ndarray) -> bytes:
    """Counts, most of them small, in few bytes."""
    return zlib.compress(counts.astype(np.min_scalar_type(counts.max(initial=0))).tobytes(), 1)


def unpacked(data: bytes, size: int) -> np.ndarray:
    """The ``size`` counts that :func:`packed` was given."""
    plain = zlib.decompress(data)
    return np.frombuffer(plain, f"u{len(plain) // size}").astype(np.int64)


def _common_shingles(docs: DataFrame, width: int, share: float) -> np.ndarray:
    """Flags per value of a shingle's last ``COUNTED_BITS`` bits: true if more than ``share`` of all texts hold such a shingle, or
    clearly more texts than hold those of most other values.  In a large corpus, many rare shingles share each value, so that
    the second limit is the lower one.

    Each task counts its texts in one array of fixed size, and Spark adds up these arrays in slices.
    """
    slices = 256

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(1 << COUNTED_BITS, np.uint32)
        for batch in batches:
            for text in batch["text"]:
                held[shingle_set(text, width) & np.uint64(len(held) - 1)] += 1  # once per text
        if held.any():
            yield pd.DataFrame({"slice": range(slices), "counts": [packed(part) for part in np.split(held, slices)]})

    least = max(2.0, share * docs.count())

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(unpacked(counts, (1 << COUNTED_BITS) // slices) for counts in rows["counts"])
        usual = np.median(total)
        limit = min(least, usual + 6 * np.sqrt(usual) + 2)
        return pd.DataFrame({"place": np.flatnonzero(total > limit) + int(rows["slice"].iat[0]) * len(total)})

    found = (docs.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "slice int, counts binary")
             .groupBy("slice").applyInPandas(add, "place long").toPandas())
    common = np.zeros(1 << COUNTED_BITS, bool)
    common[found["place"].to_numpy(np.int64)] = True
    return common


def _profile(docs: DataFrame, width: int, percent: int, common: np.ndarray) -> DataFrame:
    """(doc_id, n_shingles, digest, prefix): set size, set identity, and the shingles that any partner shares."""
    held = docs.sparkSession.sparkContext.broadcast(common)

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = held.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                s = shingle_set(text, width)
                n = len(s)
                digest = blake2b(s.tobytes(), digest_size=16).hexdigest()
                late = last[s & np.uint64(len(last) - 1)]
                keep = n - -(-percent * n // 100) + 1 if n else 0
                first = np.concatenate((s[~late], s[late]))[:keep]
                rows.append((doc_id, n, digest, first.view(np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "digest", "prefix"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInPandas(
        profile, "doc_id long, n_shingles long, digest string, prefix array<long>")


class _Tree:
    """Sets in leaves, with bitmaps, size ranges and bitmap collisions combined upwards."""

    def __init__(self, sets: list[np.ndarray]):
        sizes = np.array([len(s) for s in sets])
        self.order = np.lexsort(([s[0] for s in sets], sizes))
        bits = 1 << int(np.clip(np.ceil(np.log2(8 * np.median(sizes) + 1)), 9, 15))
        maps = np.zeros((len(sets), bits // 8), np.uint8)
        for row, i in enumerate(self.order):
            flags = np.zeros(bits, np.uint8)
            flags[sets[i] & np.uint64(bits - 1)] = 1
            maps[row] = np.packbits(flags)
        maps = maps.view(np.uint64)
        low = sizes[self.order]
        lost = low - np.bitwise_count(maps).sum(axis=1).astype(int)
        self.levels = [(maps, low, low, lost)]
        while len(maps) > 1:
            starts = np.arange(0, len(maps), FAN_OUT)
            maps = np.bitwise_or.reduceat(maps, starts)
            low, high, lost = (f.reduceat(x, starts) for f, x in zip(
                (np.minimum, np.maximum, np.maximum), self.levels[-1][1:], strict=True))
            self.levels.append((maps, low, high, lost))

    def candidates(self, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of sets that the bounds can't rule out, in batches."""
        yield from self._walk(len(self.levels) - 1, np.array([0]), np.array([0]), percent)

    def _walk(self, level: int, a: np.ndarray, b: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        maps, low, high, lost = self.levels[level]
        most = 2**21 // maps.shape[1]  # pairs whose bitmaps take 16 MB
        for at in range(0, len(a), most):
            x, y = a[at:at + most], b[at:at + most]
            fits = (100 * high[x] >= percent * low[y]) & (100 * high[y] >= percent * low[x])
            x, y = x[fits], y[fits]
            overlap = np.bitwise_count(maps[x] & maps[y]).sum(axis=1) + np.minimum(lost[x], lost[y])
            fits = overlap >= _least_overlap(low[x], low[y], percent)
            x, y = x[fits], y[fits]
            if level == 0:
                apart = x != y
                yield self.order[x[apart]], self.order[y[apart]]
            elif len(x):
                below = len(self.levels[level - 1][1])
                i, j = (k.ravel() for k in np.meshgrid(np.arange(FAN_OUT), np.arange(FAN_OUT)))
                left, right = (x[:, None] * FAN_OUT + i).ravel(), (y[:, None] * FAN_OUT + j).ravel()
                real = (left < below) & (right < below) & (left <= right)
                yield from self._walk(level - 1, left[real], right[real], percent)


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links (i, j) that join ``sets`` into the components of the full link graph."""
    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    links = []
    for left, right in _Tree(sets).candidates(percent) if len(sets) > 1 else ():
        for i, j in zip(left.tolist(), right.tolist(), strict=True):
            if (p := root(i)) != (q := root(j)):
                a, b = sorted((sets[i], sets[j]), key=len)
                both = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
                if 100 * both >= percent * (len(a) + len(b) - both):
                    parent[p] = q
                    links.append((i, j))
    return links


def _tasks(met: DataFrame, chunk: int) -> DataFrame:
    """(doc_id, task, c, d): small blocks share a task; each pair (c, d) of chunks of a large one is a task."""
    shared = max(1, met.count() * 2 // chunk)
    sizes = met.groupBy("block").agg(F.count("*").alias("size"))
    task = F.when(F.col("size") * 2 > chunk, F.col("block").cast("string")).otherwise(
        F.concat(F.lit("shared "), F.pmod(F.xxhash64("block"), F.lit(shared))))
    return (met.join(sizes, "block").select("doc_id", task.alias("task"), F.ceil(F.col("size") / chunk).alias("chunks")).distinct()
            .withColumn("own", F.pmod(F.xxhash64("doc_id"), "chunks"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
            .select("doc_id", "task", F.least("own", "other").alias("c"), F.greatest("own", "other").alias("d")))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, chunk: int = 2048,
                    common_share: float = 0.0004) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    Two documents link when 100 * |A and B| >= percent * |A or B| for their sets of ``width``-word
    shingles.  component_id is the smallest doc_id reachable by links.  A null or empty text has no
    shingles and its own component.  doc_id must not be null; repeated ids share one component.
    Other columns are ignored.  ``chunk`` bounds the sets that one task holds at a time.
    """
    docs = docs.select("doc_id", "text")
    profile = stored(_profile(docs, width, percent, _common_shingles(docs, width, common_share)), "shingles")
    filled = profile.where("n_shingles > 0")
    same = filled.groupBy("digest").agg(F.min("doc_id").alias("rep"))
    reps = filled.groupBy("digest").agg(F.min_by(F.struct("doc_id", "n_shingles", "prefix"), "doc_id").alias("r")).select("r.*")

    # If a shingle at place i (from 0) is the first that two sets share, they share at most n - i, which
    # bounds the size of a partner.  One that is larger must follow in order of size, one that is smaller come before.
    by_size = Window.partitionBy("s").orderBy("n_shingles", "doc_id")
    most = F.floor((100 + percent) * (F.col("n_shingles") - F.col("place")) / percent) - F.col("n_shingles")
    fits = (F.lead("n_shingles").over(by_size) <= F.col("most")) | (
        F.max("most").over(by_size.rowsBetween(Window.unboundedPreceding, -1)) >= F.col("n_shingles"))
    met = (reps.select("doc_id", "n_shingles", F.posexplode("prefix").alias("place", "s")).withColumn("most", most)
           .withColumn("s", F.col("s").bitwiseAND(F.lit((1 << MET_BITS) - 1)))
           .withColumn("fits", fits).withColumn("block", F.min(F.when(F.col("fits"), F.col("doc_id"))).over(Window.partitionBy("s")))
           .where("fits").select("block", "doc_id").distinct())
    places = _tasks(stored(met, "blocks"), chunk)

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["id"].to_numpy()
        found = spanning_links([shingle_set(t, width) for t in rows["text"]], percent)
        return pd.DataFrame([(ids[i], ids[j]) for i, j in found], columns=["a", "b"]).astype("int64")

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    found = (texts.join(small(places), "doc_id").select(F.col("doc_id").alias("id"), "task", "c", "d", "text")
             .groupBy("task", "c", "d").applyInPandas(links, "a long, b long"))
    parts = connected_components(found)
    return (profile.select("doc_id", "n_shingles", "digest").join(same, "digest", "left")
            .join(parts, F.col("rep") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", F.when(F.col("n_shingles") > 0, F.col("rep")), "doc_id").alias("component_id")))
