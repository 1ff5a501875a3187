"""Audit how corpus filters interact: what each would remove at each step of every order.

Spark counts the documents of each part by failure mask, the set of filters that a document fails.  A part's
few masks form a decision diagram with one level per filter, whose nodes hold counts and are shared where equal.  Swapping
two adjacent levels rebuilds only these two, and a chain of such swaps leads through all orders.  In each order,
the path on which all filters pass shows what every step keeps and removes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def adjacent_swaps(n: int) -> Iterator[int]:
    """Places i at which swapping items i and i + 1 leads from one order of n items through all others, once each."""
    if n < 2:
        return
    # The last item walks through the others, and they take their next order whenever it reaches an end.
    inner, down = [*adjacent_swaps(n - 1), None], True
    for swap in inner:
        yield from range(n - 2, -1, -1) if down else range(n - 1)
        if swap is not None:
            yield swap + down
        down = not down


class Diagram:
    """A decision diagram over failure masks.

    ``levels[i]`` holds the nodes that decide on filter ``order[i]``: (passing, failing), places of nodes of the
    next level, or None where no document is left.  The last level holds the counts of documents.
    """

    def __init__(self, filters: Sequence[str], counts: Mapping[int, tuple[int, ...]]):
        self.order = list(filters)
        self.levels: list[list[tuple]] = [[] for _ in range(len(filters) + 1)]
        self.root = self._build(0, dict(counts))

    def _node(self, level: int, node: tuple) -> int | None:
        """The place of ``node`` in its level, which holds equal nodes once."""
        if level < len(self.order) and node == (None, None):
            return None
        if node not in self.levels[level]:
            self.levels[level].append(node)
        return self.levels[level].index(node)

    def _build(self, level: int, counts: dict[int, tuple[int, ...]]) -> int | None:
        if not counts:
            return None
        if level == len(self.order):
            return self._node(level, counts[0])
        sides = [{mask >> 1: n for mask, n in counts.items() if mask & 1 == failed} for failed in (0, 1)]
        return self._node(level, tuple(self._build(level + 1, side) for side in sides))

    def swap(self, i: int) -> None:
        """Exchange the filters at places i and i + 1."""
        upper, lower = self.levels[i], self.levels[i + 1]
        self.levels[i + 1] = []
        for at, sides in enumerate(upper):
            ways = [(None, None) if side is None else lower[side] for side in sides]
            upper[at] = tuple(self._node(i + 1, side) for side in zip(*ways, strict=True))
        self.order[i], self.order[i + 1] = self.order[i + 1], self.order[i]

    def total(self, level: int, at: int | None) -> np.ndarray | int:
        """Counts of all documents under a node."""
        if at is None:
            return 0
        node = self.levels[level][at]
        return np.array(node) if level == len(self.order) else sum(self.total(level + 1, side) for side in node)

    def steps(self) -> Iterator[tuple[str, np.ndarray | int, np.ndarray | int]]:
        """Filter, counts kept and counts removed of each step, from the path on which all filters pass."""
        at = self.root
        for level, name in enumerate(self.order):
            passing, failing = (None, None) if at is None else self.levels[level][at]
            yield name, self.total(level + 1, passing), self.total(level + 1, failing)
            at = passing


def audit_part(filters: Sequence[str], counts: Mapping[int, tuple[int, ...]]) -> list[tuple]:
    """Rows (order, step, kept, removed, redundant, unique_fails, marked rows removed..., shapley) for every step of every order."""
    diagram, found = Diagram(filters, counts), []
    none = np.zeros(len(next(iter(counts.values()))), int)
    for swap in [None, *adjacent_swaps(len(filters))]:
        if swap is not None:
            diagram.swap(swap)
        found += [("".join(diagram.order), step, name, none + kept, none + removed)
                  for step, (name, kept, removed) in enumerate(diagram.steps(), 1)]
    # A filter's first step removes all that fail it, its last one those that fail no other.
    fails = {name: removed[0] for _, step, name, _, removed in found if step == 1}
    only = {name: removed[0] for _, step, name, _, removed in found if step == len(filters)}
    shapley = Counter()
    for _, _, name, _, removed in found:
        shapley[name] += removed[0]
    return [(order, step, kept[0], removed[0], fails[name] - removed[0], only[name], *removed[1:], shapley[name])
            for order, step, name, kept, removed in found]


def failure_counts(docs: DataFrame, labels: DataFrame, part: Column, filters: Mapping[str, Column],
                   marks: Mapping[str, Column]) -> DataFrame:
    """(part, mask, docs, and a count per mark): documents by failure mask, whose highest bit stands for copies."""
    names = ["docs", *marks]
    flagged = labels.groupBy("doc_id").agg(F.count("*").alias("labels"), *[F.max(F.coalesce(m.cast("int"), F.lit(0))).alias(name) for name, m in marks.items()])
    mask = sum((F.when(fails, 2**i).otherwise(0) for i, fails in enumerate(filters.values())), F.lit(0))
    # Rows without an id match no label; a number of their own keeps them from meeting in one task.
    alone = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id()).otherwise(-1)
    rows = (docs.select("doc_id", alone.alias("alone"), part.alias("part"), mask.alias("mask"), F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))
            .join(flagged.withColumn("alone", F.lit(-1).cast("long")), ["doc_id", "alone"], "left"))
    counted = [F.count("*").alias("docs"), *[F.sum(F.coalesce(m, F.lit(0))).alias(m) for m in marks]]
    by_id = rows.groupBy("doc_id", "alone", "part", "mask", "digest").agg(*counted)
    # Copies share a mask.  All rows of a text but those of its smallest id fail as copies.
    texts = by_id.groupBy("digest", "part", "mask").agg(
        *[F.sum(n).alias(n) for n in names], F.min_by(F.struct("doc_id", *names), "doc_id").alias("first"))
    lowest = F.min("first.doc_id").over(Window.partitionBy("digest"))
    texts = texts.withColumn("lowest", lowest)
    kept = {n: F.when(F.col("lowest").isNull(), F.col(n)).when(F.col("first.doc_id") == F.col("lowest"), F.col(f"first.{n}")).otherwise(0) for n in names}
    sides = F.array(F.struct("mask", *[kept[n].alias(n) for n in names]),
                    F.struct((F.col("mask") + 2**len(filters)).alias("mask"), *[(F.col(n) - kept[n]).alias(n) for n in names]))
    return (texts.select("part", F.explode(sides).alias("x")).select("part", "x.*").where("docs > 0")
            .groupBy("part", "mask").agg(*[F.sum(n).alias(n) for n in names]))


def audit_filters(docs: DataFrame, labels: DataFrame, part: Column, filters: Mapping[str, Column], copies: str,
                  marks: Mapping[str, Column]) -> DataFrame:
    """One row per part, order of the filters and step, for all orders.

    ``filters`` maps one-letter names to conditions that failing documents meet; null counts as passing.
    One more filter, named ``copies``, fails texts that equal that of a smaller doc_id anywhere in the table.
    Null texts count as empty there.  A null id is larger than any other, and of texts with null ids only, all pass.
    ``marks`` maps names to conditions on ``labels``; of an id's repeated labels, one that meets it is enough.

    Columns: part, filter_order, step (from 1), and counts of the part's documents: kept after the step,
    removed by it, redundant (failing its filter but removed earlier), unique_fails (failing no other
    filter), marked ones removed by it under each mark's name, and shapley (removed by its filter, summed over all orders).
    An empty table gives no rows.
    """
    names = [*filters, copies]
    columns = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *marks, "shapley"]

    def audit(rows: pd.DataFrame) -> pd.DataFrame:
        counts = {int(mask): tuple(map(int, n)) for _, mask, *n in rows.itertuples(index=False)}
        return pd.DataFrame([(rows["part"].iloc[0], *row) for row in audit_part(names, counts)], columns=columns)

    kinds = ["string", "string", "int", *["long"] * (len(columns) - 3)]
    return failure_counts(docs, labels, part, filters, marks).groupBy("part").applyInPandas(
        audit, ", ".join(f"{c} {k}" for c, k in zip(columns, kinds, strict=True)))
