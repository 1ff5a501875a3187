import numpy as np
import pandas as pd
import pytest

from mendtable.functions.rowhash import normals, poisson_counts
from mendtable.operators import trees
from mendtable.sources.tables import read_table


def _best_split(x, y, min_rows):
    """(error, feature, threshold) of the best single split, by trying all."""
    found = []
    for f in range(x.shape[1]):
        for cut in np.unique(x[:, f])[:-1]:
            left = x[:, f] <= cut
            if min(left.sum(), (~left).sum()) >= min_rows:
                found.append((y[left].var() * left.sum() + y[~left].var() * (~left).sum(), f, cut))
    return min(found)


def test_trees_split_where_the_error_is_least(spark):
    rng = np.random.default_rng(0)
    x, group = rng.integers(0, 12, (600, 3)).astype(float), rng.integers(0, 2, 600)
    y = np.where(x[np.arange(600), group] > 5, 10.0, 0.0) + x[:, 2] + rng.normal(size=600)
    rows = spark.createDataFrame([(int(g), *map(float, r), float(t)) for g, r, t in zip(group, x, y)], "g int, a double, b double, c double, y double")
    edges = trees.bin_edges(rows, ["a", "b", "c"], bins=64)
    grown = trees.grow(rows, "g", 3, ["a", "b", "c"], "y", edges, 4, 5)
    for g in range(2):
        error, f, cut = _best_split(x[group == g], y[group == g], 5)
        assert grown.feature[g, 0] == f == g
        bins = grown.binned(pd.DataFrame(x[group == g], columns=["a", "b", "c"]))
        assert ((bins[:, f] <= grown.cut[g, 0]) == (x[group == g][:, f] <= cut)).all()
    found = rows.select("g", "y", grown.predict("g", 4).alias("p")).toPandas()
    assert np.sqrt(((found["p"] - found["y"]) ** 2).mean()) < 0.3 * y.std()
    assert (grown.value[2] == 0).all()  # no rows


def test_hashed_draws_follow_their_distributions():
    hashes = np.random.default_rng(2).integers(-2**63, 2**63 - 1, 20_000)
    counts, noise = poisson_counts(hashes, 3), normals(hashes, 3)
    for moments in (counts.mean(axis=0), counts.var(axis=0), noise.var(axis=0)):
        assert np.allclose(moments, 1, atol=0.05)
    assert np.allclose(np.corrcoef(np.column_stack((counts, noise)).T), np.eye(6), atol=0.03)
