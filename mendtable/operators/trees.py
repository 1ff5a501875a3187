"""Regression trees from histograms, grown for many data sets at once.

Rows carry the number of the tree that they train: a completed dataset or a fold, for example.  Each level
takes one pass, in which Spark sums rows and targets by tree, node, feature and bin.  Only these sums reach the driver,
which picks the splits.  Missing values lie below all others.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mendtable.operators.models import sum_over_tasks


def bin_edges(df: DataFrame, columns: Sequence[str], bins: int = 32) -> dict[str, np.ndarray]:
    """Distinct values that cut each column into at most ``bins`` bins of about equal counts."""
    places = [i / bins for i in range(1, bins)]
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), places, 100 * bins).alias(c) for c in columns]).first()
    return {c: np.unique(np.array(row[c] or [], float)) for c in columns}


@dataclass
class Trees:
    """Node ``i`` of a tree has the children ``2 i + 1`` (bins up to ``cut``) and ``2 i + 2``; ``feature`` is -1 in leaves."""

    features: list[str]
    edges: list[np.ndarray]
    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray

    def binned(self, rows: pd.DataFrame) -> np.ndarray:
        """The bin of each feature: 0 for missing values, then one more than the edges below the value."""
        cells = [np.where(rows[f].isna(), 0, 1 + np.searchsorted(e, rows[f].to_numpy(float))) for f, e in zip(self.features, self.edges, strict=True)]
        return np.column_stack(cells) if len(rows) else np.zeros((0, len(cells)), int)

    def nodes(self, tree: np.ndarray, bins: np.ndarray, depth: int) -> np.ndarray:
        """Where rows end up after at most ``depth`` splits."""
        at = np.zeros(len(tree), int)
        for _ in range(depth):
            f = self.feature[tree, at]
            right = bins[np.arange(len(at)), f] > self.cut[tree, at]
            at = np.where(f < 0, at, 2 * at + 1 + right)
        return at

    def predict(self, tree: str, depth: int) -> Column:
        """The prediction of the tree that the column ``tree`` names, on Arrow batches."""
        @F.pandas_udf("double")
        def predicted(number: pd.Series, *columns: pd.Series) -> pd.Series:
            own = number.to_numpy(int)
            bins = self.binned(pd.DataFrame(dict(zip(self.features, columns, strict=True))))
            return pd.Series(self.value[own, self.nodes(own, bins, depth)])

        return predicted(tree, *[F.col(f).cast("double") for f in self.features])


def grow(rows: DataFrame, tree: str, n_trees: int, features: Sequence[str], target: str, edges: dict[str, np.ndarray],
         depth: int, min_rows: int = 5) -> Trees:
    """Least-squares trees 0 to ``n_trees`` - 1; each row trains the one that its column ``tree`` names.

    Splits leave at least ``min_rows`` rows on both sides.  A tree without rows predicts 0.  Rows without
    a target are left out.
    """
    features, size = list(features), 2 ** (depth + 1) - 1
    grown = Trees(features, [edges[f] for f in features], np.full((n_trees, size), -1), np.zeros((n_trees, size), int), np.zeros((n_trees, size)))
    width = 2 + max(len(e) for e in grown.edges)
    data = rows.select(F.col(tree).alias("tree"), F.col(target).cast("double").alias("target"),
                       *[F.col(f).cast("double").alias(f) for f in features]).where("target is not null")
    for level in range(depth):
        first, count = 2**level - 1, 2**level
        shape = (2, n_trees, count, len(features), width)

        def sums(batch: pd.DataFrame) -> np.ndarray:
            own, bins, y = batch["tree"].to_numpy(int), grown.binned(batch), batch["target"].to_numpy(float)
            node = grown.nodes(own, bins, level) - first
            own, node, bins, y = (x[node >= 0] for x in (own, node, bins, y))  # the others rest in leaves above
            cell = (((own * count + node)[:, None] * len(features) + np.arange(len(features))) * width + bins).ravel()
            each, cells = np.repeat(y, len(features)), n_trees * count * len(features) * width
            return np.concatenate((np.bincount(cell, minlength=cells), np.bincount(cell, each, minlength=cells)))

        n, total = sum_over_tasks(data, data.columns, sums, int(np.prod(shape))).reshape(shape)
        left_n, left_sum = n.cumsum(axis=-1), total.cumsum(axis=-1)
        all_n, all_sum = left_n[..., -1:], left_sum[..., -1:]
        right_n, right_sum = all_n - left_n, all_sum - left_sum
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = left_sum**2 / left_n + right_sum**2 / right_n - all_sum**2 / all_n
            if level == 0:
                grown.value[:, 0] = np.nan_to_num(all_sum[:, 0, 0, 0] / all_n[:, 0, 0, 0])
        gain = np.where((left_n >= min_rows) & (right_n >= min_rows), gain, -np.inf).reshape(n_trees, count, -1)
        best = gain.argmax(axis=-1)
        for t, node in zip(*np.nonzero(gain.max(axis=-1) > 1e-12), strict=True):
            f, cut = divmod(int(best[t, node]), width)
            at = first + node
            grown.feature[t, at], grown.cut[t, at] = f, cut
            grown.value[t, 2 * at + 1] = left_sum[t, node, f, cut] / left_n[t, node, f, cut]
            grown.value[t, 2 * at + 2] = right_sum[t, node, f, cut] / right_n[t, node, f, cut]
    return grown


def tune(rows: DataFrame, fold: Column, folds: int, features: Sequence[str], target: str, edges: dict[str, np.ndarray],
         depth: int = 6, min_rows: Sequence[int] = (5, 50)) -> list[dict]:
    """Cross-validated error of every depth up to ``depth`` and each of ``min_rows``: dicts of depth, min_rows and rmse.

    The trees of all folds grow together, and shallower ones are their upper levels.  ``fold`` numbers the rows from 0.
    """
    data = rows.select(fold.cast("int").alias("fold"), F.col(target).cast("double").alias("target"),
                       *[F.col(f).cast("double").alias(f) for f in features]).where("target is not null").persist()
    train = data.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(folds - 1)))).where("tree != fold")
    tried = []
    for least in min_rows:
        grown = grow(train, "tree", folds, features, "target", edges, depth, least)

        def errors(batch: pd.DataFrame) -> np.ndarray:
            own, bins, y = batch["fold"].to_numpy(int), grown.binned(batch), batch["target"].to_numpy(float)
            return np.array([len(y), *[((grown.value[own, grown.nodes(own, bins, d)] - y) ** 2).sum() for d in range(1, depth + 1)]])

        n, *squares = sum_over_tasks(data, data.columns, errors, depth + 1)
        tried += [{"depth": d, "min_rows": least, "rmse": float(np.sqrt(s / max(n, 1)))} for d, s in enumerate(squares, 1)]
    data.unpersist()
    return tried
