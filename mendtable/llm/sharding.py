"""Cut a corpus into shards of nearly equal bytes, keeping equal texts together.

Texts are ordered by hash, so that equal texts stand together as one atomic group.  The smallest shard
capacity with which greedy filling needs no more than the wanted shards is found by binary search.  Within
it, the order is cut so that the smallest shard is as large as possible.  Groups larger than an even share get shards of their own first, so that their size
doesn't set the capacity of the others.  The search works on a histogram of the order.  Only the cells where a cut may fall
are split further, down to single groups, so the driver never holds the group sizes of the whole corpus.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mendtable.llm.common import stored

#: Bits of the hash that one level of the histogram resolves.
STEP = 10


def greedy_cuts(sizes: list[int], capacity: int) -> list[int]:
    """Indexes where new shards start when each takes groups in order while they fit in ``capacity``."""
    ends = list(accumulate(sizes))
    cuts, at, base = [], 0, 0
    while (at := bisect_right(ends, base + capacity, lo=at)) < len(sizes):
        cuts.append(at)
        base = ends[at - 1]
    return cuts


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least capacity with which greedy filling of ``sizes`` in order takes at most ``shards`` shards."""
    low, high = max([0, *sizes]), sum(sizes)
    low = max(low, -(-high // shards))
    while low < high:
        middle = (low + high) // 2
        if len(greedy_cuts(sizes, middle)) < shards:
            high = middle
        else:
            low = middle + 1
    return low


def even_cuts(sizes: list[int], capacity: int, shards: int) -> list[int]:
    """Indexes where shards start when none exceeds ``capacity`` and the smallest is as large as possible."""
    ends = np.concatenate(([0], np.cumsum(np.array(sizes, np.int64))))

    def reached(least: int) -> list[np.ndarray]:
        """For each number of shards, the places where they can end if each holds at least ``least``."""
        found = [ends == 0]
        first, last = np.searchsorted(ends, ends - capacity), np.searchsorted(ends, ends - least, side="right")
        for _ in range(shards):
            before = np.concatenate(([0], np.cumsum(found[-1])))
            found.append(before[np.maximum(last, first)] > before[first])
        return found

    low, high = 0, int(ends[-1]) // shards
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if reached(middle)[-1][-1] else (low, middle - 1)
    ways, at, cuts = reached(low), len(sizes), []
    for n in range(shards - 1, 0, -1):
        fits = np.flatnonzero(ways[n] & (ends >= ends[at] - capacity) & (ends <= ends[at] - low))
        at = int(fits[np.argmin(np.abs(ends[fits] - ends[at] * n // (n + 1)))])
        cuts.append(at)
    return sorted({c for c in cuts if 0 < c < len(sizes)})


def _cells(groups: DataFrame, bits: int) -> Column:
    return F.shiftrightunsigned("group", 64 - bits)


def _open_cells(cells: list[tuple], shards: int) -> list[int]:
    """Indexes of cells of several groups in which a cut of the best partition may fall.

    The best capacity lies between ``low``, which no partition can beat, and ``high``, reached by whole
    cells.  So the k-th cut lies between the ends reached by k shards of either capacity.
    """
    sizes = [c[1] for c in cells]
    total, high = sum(sizes), smallest_capacity(sizes, shards)
    low = max([-(-total // shards), *(c[3] for c in cells)])
    ends = list(accumulate(sizes))
    found, first, last = set(), 0, 0
    while first < total and last < total:
        reach = bisect_right(ends, first + low)
        first = max(first + 1, ends[reach - 1] if reach else 0)
        last = min(total, last + high)
        found.update(range(bisect_right(ends, first), min(len(cells), bisect_right(ends, last) + 1)))
    return sorted(i for i in found if cells[i][2] > 1)


def cut_points(groups: DataFrame, shards: int) -> tuple[list[int], int]:
    """Group hashes (as unsigned numbers) at which the second and later shards start, and the shards' capacity.

    ``groups`` has one row (group, bytes) per atomic group; shards are contiguous in unsigned order of group.
    """
    def histogram(rows: DataFrame, bits: int) -> list[tuple]:
        found = rows.groupBy(_cells(rows, bits).alias("cell")).agg(
            F.sum("bytes").alias("bytes"), F.count("*").alias("groups"), F.max("bytes").alias("largest")).collect()
        return [((r["cell"] % 2**bits) << (64 - bits), r["bytes"], r["groups"], r["largest"]) for r in found]

    bits = STEP
    cells = sorted(histogram(groups, bits))
    while (split := _open_cells(cells, shards)) and bits < 60:
        wanted = [cells[i][0] >> (64 - bits) for i in split]
        inside = groups.where(_cells(groups, bits).isin(wanted))
        bits += STEP
        cells = sorted([c for i, c in enumerate(cells) if i not in set(split)] + histogram(inside, bits))
    sizes = [c[1] for c in cells]
    capacity = smallest_capacity(sizes, shards)
    return [cells[i][0] for i in even_cuts(sizes, capacity, shards)] if cells else [], capacity


def oversized(groups: DataFrame, shards: int) -> list[int]:
    """Groups that hold more than an even share of what the larger ones leave, largest first."""
    found, left = [], groups.agg(F.sum("bytes")).first()[0] or 0
    for row in groups.orderBy(F.desc("bytes"), "group").limit(shards).collect():
        if row["bytes"] * (shards - len(found)) <= left:
            break
        found.append(row["group"])
        left -= row["bytes"]
    return found


def assign_shards(docs: DataFrame, shards: int = 24, overhead: int = 8, rows_per_task: int = 100_000) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard (from 0) and slot (from 0, gapless in a shard).

    size is the text's UTF-8 bytes plus ``overhead``.  Equal texts share a shard, and so do all null texts
    (size ``overhead``, null text_crc32).  The largest shard is as small as any contiguous partition
    allows.  A group of copies larger than an even share fills one of the last shards alone, and the others
    share the rest evenly.  Tables of few groups may leave shards empty.  doc_id may repeat or be null.  Extra columns are ignored.
    """
    rows = stored(docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + overhead).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"), F.xxhash64("text").alias("group")), "sized")
    groups = stored(rows.groupBy("group").agg(F.sum("size").alias("bytes")), "groups")
    cuts, capacity = cut_points(groups, shards)
    if alone := oversized(groups, shards):
        others, needed = cut_points(groups.where(~F.col("group").isin(alone)), shards - len(alone))
        # With few groups, small ones may fit only beside a large one.
        cuts, alone = (others, alone) if needed <= capacity else (cuts, [])
    # Flipping the top bit makes signed comparison follow unsigned order.
    place = F.col("group").bitwiseXOR(F.lit(-2**63))
    shard = sum((F.when(place >= F.lit(c - 2**63), 1).otherwise(0) for c in cuts), F.lit(0))
    for n, group in enumerate(alone, shards - len(alone)):
        shard = F.when(F.col("group") == group, n).otherwise(shard)
    parts = max(1, rows.count() // (rows_per_task * shards) + 1)
    rows = rows.select("doc_id", "size", "text_crc32", shard.cast("int").alias("shard"),
                       F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(parts)).alias("part"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "part").count().select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")
    return (rows.withColumn("row", F.row_number().over(inside)).join(F.broadcast(starts), ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("row") - 1).alias("slot")))
