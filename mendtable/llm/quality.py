"""Grade documents with ordinal cumulative-link regression on hashed words.

P(grade >= k) = logistic(w.x - t_k), with one weight vector w for all grades and ordered thresholds t_k.
x marks which words and symbol runs a text holds.  The model is fitted on a bounded sample of rated
documents and scores every document in parallel.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A word (letters, digits and non-ASCII bytes) or a run of symbols.
TOKEN = re.compile(rb"[a-z0-9\x80-\xff]+|[^a-z0-9\x80-\xff\s]+")


def marks(text: bytes | None, dimensions: int) -> np.ndarray:
    """The distinct hashed tokens of a whole text, lower-cased; empty for null."""
    tokens = TOKEN.findall(text.lower()) if text else []
    if not tokens:
        return np.empty(0, np.int64)
    cells = np.empty(len(tokens), dtype=object)
    cells[:] = tokens
    places = np.sort((pd.util.hash_array(cells, categorize=False) % np.uint64(dimensions)).astype(np.int64))
    return places[np.concatenate(([True], places[1:] != places[:-1]))]


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


@dataclass
class GradeModel:
    """Weights of hashed tokens, and the ordered thresholds of grades 1, 2, ..."""

    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, margins: np.ndarray) -> np.ndarray:
        """P(grade >= k) for each margin (rows) and each k from 1 (columns)."""
        return _logistic(np.asarray(margins)[:, None] - self.thresholds)

    def score(self, docs: DataFrame) -> DataFrame:
        """doc_id, expected_grade, and top_probability, that of the highest grade, for every row of ``docs``.

        A null or empty text has no tokens, so its score rests on the thresholds alone.
        """
        held = docs.sparkSession.sparkContext.broadcast(self)

        def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            model = held.value
            for batch in batches:
                margins = [model.weights[marks(t, len(model.weights))].sum() for t in batch["text"]]
                p = model.at_least(np.array(margins, float))
                yield pd.DataFrame({"doc_id": batch["doc_id"], "expected_grade": p.sum(axis=1), "top_probability": p[:, -1]})

        kind = docs.schema["doc_id"].dataType.simpleString()
        return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInPandas(
            score, f"doc_id {kind}, expected_grade double, top_probability double")


def fit(rows: list[np.ndarray], grades: np.ndarray, levels: int, dimensions: int, penalty: float = 0.03, steps: int = 200) -> GradeModel:
    """Maximum likelihood with an L1 penalty on the weights, by proximal Adam steps over all rows at once.

    The penalty falls with the square root of the number of rows.  Tokens of fewer than 3 rows get no weight.
    """
    at, row = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    often = np.bincount(at, minlength=dimensions)[at] >= 3
    at, row, n = at[often], row[often], len(rows)
    # The first threshold is free; exponentials of the other parameters are the gaps between thresholds.
    p = np.zeros(dimensions + levels)
    mean, square = np.zeros_like(p), np.zeros_like(p)
    for step in range(1, steps + 1):
        w, first, gaps = p[:dimensions], p[dimensions], np.exp(p[dimensions + 1:])
        t = np.concatenate(([-np.inf], first + np.concatenate(([0.0], np.cumsum(gaps))), [np.inf]))
        margin = np.bincount(row, w[at], minlength=n)
        over, under = _logistic(margin - t[grades]), _logistic(margin - t[grades + 1])
        chance = np.maximum(over - under, 1e-12)
        slope_over, slope_under = over * (1 - over) / chance, under * (1 - under) / chance
        g = np.zeros_like(p)
        g[:dimensions] = np.bincount(at, (slope_under - slope_over)[row], minlength=dimensions) / n
        by_threshold = (np.bincount(grades, slope_over, minlength=levels + 2)[1:levels + 1]
                        - np.bincount(grades + 1, slope_under, minlength=levels + 2)[1:levels + 1]) / n
        g[dimensions] = by_threshold.sum()
        g[dimensions + 1:] = np.cumsum(by_threshold[::-1])[::-1][1:] * gaps
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        rate = 0.05 * min(1.0, 2 * (1 - step / (steps + 1))) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        p -= rate * mean / (1 - 0.9**step)
        w = p[:dimensions]
        p[:dimensions] = np.sign(w) * np.maximum(np.abs(w) - rate[:dimensions] * penalty / np.sqrt(n), 0)
    return GradeModel(p[:dimensions].copy(), p[dimensions] + np.concatenate(([0.0], np.cumsum(np.exp(p[dimensions + 1:])))))


def fit_grades(rated: DataFrame, levels: int = 2, max_rows: int = 12_000, dimensions: int = 2**16) -> GradeModel:
    """Fit on ``rated`` (doc_id, text, grade from 0 to ``levels``).

    About ``max_rows`` rows at most, chosen by a hash of doc_id, reach the driver, as hashed tokens only.
    Rows without a grade are left out.  Repeated rows count each time.  Without rated rows, nothing speaks
    against any document, and the model gives all the top grade.
    """
    rated = rated.where("grade is not null").select("doc_id", "text", "grade")
    share = min(1.0, max_rows / max(1, rated.count()))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"grade": batch["grade"], "marks": [marks(t, dimensions).astype(np.int32) for t in batch["text"]]})

    chosen = (rated.where(F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(2**20)) < share * 2**20)
              .select("grade", F.col("text").cast("binary").alias("text")).mapInPandas(hashed, "grade int, marks array<int>").toPandas())
    if chosen.empty:
        return GradeModel(np.zeros(dimensions), np.full(levels, -np.inf))
    return fit([np.asarray(m, np.int64) for m in chosen["marks"]], chosen["grade"].to_numpy(np.int64), levels, dimensions)


def rate(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, text and grade of the labelled documents: 0 toxic, 1 poor, 2 good, null if a label is missing."""
    grade = F.when(F.col("toxic") == 1, 0).when((F.col("toxic") == 0) & (F.col("quality") == 0), 1).when(
        (F.col("toxic") == 0) & (F.col("quality") == 1), 2)
    return docs.select("doc_id", "text").join(labels.select("doc_id", grade.alias("grade")), "doc_id")
