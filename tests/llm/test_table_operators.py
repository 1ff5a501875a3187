from itertools import combinations_with_replacement, pairwise

import numpy as np
from pyspark.sql import functions as F

from mendtable.llm import components, mixture, pivot_search, sharding


def test_search_matches_all_products(spark):
    rng = np.random.default_rng(0)
    rows = np.concatenate((rng.normal(size=(150, 6)), np.ones((100, 6)), 5 * rng.normal(size=(50, 6)))).round(2)
    odd = [(1000, None), (1050, [1.0, None]), (1100, [float("nan")]), (1150, [float("inf")])]
    vectors = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(rows)), *odd], "vec_id long, embedding array<double>")
    whole = np.floor(256 * rows).astype(int)
    expected = []
    for q in range(0, len(rows), 50):
        scores = whole @ whole[q]
        order = [i for i in np.argsort(-scores, kind="stable") if i != q][:5]
        expected += [(q, r, int(i), int(scores[i])) for r, i in enumerate(order, 1)]
    found = pivot_search.top_k(vectors, F.col("vec_id") % 50 == 0, part_rows=16)
    assert sorted(map(tuple, found.collect())) == expected
    assert pivot_search.top_k(vectors.limit(0), F.lit(True)).count() == 0
    assert pivot_search.top_k(vectors.where("vec_id < 3"), F.lit(True)).count() == 6


def _least_largest(sizes, shards):
    """The smallest possible largest sum over all contiguous partitions, by dynamic programming."""
    best = [0, *[float("inf")] * len(sizes)]
    for _ in range(shards):
        best = [0, *[min(max(best[i], sum(sizes[i:j])) for i in range(j + 1)) for j in range(1, len(sizes) + 1)]]
    return best[-1]


def test_shards_are_as_even_as_possible(spark):
    rng = np.random.default_rng(1)
    texts = [None, "", *["copy" * 40] * 30, *["é" * int(n) for n in rng.integers(1, 60, 40)]]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, size int")
    rows = sharding.assign_shards(docs, shards=5, rows_per_task=3).toPandas().set_index("doc_id")
    groups = docs.select(F.xxhash64("text").alias("h"), (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).alias("b")).toPandas()
    groups["h"] = groups["h"].to_numpy().astype("int64").view("uint64")
    assert rows.groupby("shard")["size"].sum().max() == _least_largest(groups.groupby("h")["b"].sum().sort_index().tolist(), 5)
    for _, shard in rows.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert rows.loc[list(range(2, 32)), "shard"].nunique() == 1
    assert sharding.assign_shards(docs.limit(0)).count() == 0


def test_smallest_shard_is_as_large_as_it_can_be():
    rng = np.random.default_rng(2)
    for _ in range(30):
        sizes, shards = rng.integers(1, 30, rng.integers(4, 11)).tolist(), int(rng.integers(2, 5))
        capacity = sharding.smallest_capacity(sizes, shards)
        sums = [[sum(sizes[a:b]) for a, b in pairwise([0, *cuts, len(sizes)])] for cuts in combinations_with_replacement(range(len(sizes) + 1), shards - 1)]
        found = [sum(sizes[a:b]) for a, b in pairwise([0, *sharding.even_cuts(sizes, capacity, shards), len(sizes)])]
        assert max(found) <= capacity and min(found) == max(min(s) for s in sums if max(s) <= capacity)


def test_large_groups_of_copies_leave_no_shard_empty(spark):
    texts = [*["a" * 92] * 1000, *["b" * 92] * 300, *[f"{i:092}" for i in range(1716)]]
    rows = sharding.assign_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).toPandas()
    sizes = rows.groupby("shard")["size"].sum().sort_values()
    assert sorted(sizes.index) == list(range(24)) and list(sizes) == [7800] * 22 + [30_000, 100_000]
    # A single group, and more large groups than shards.
    assert sharding.assign_shards(spark.createDataFrame([(1, "a"), (2, "a")], "doc_id long, text string")).select("shard").distinct().count() == 1
    few = sharding.assign_shards(spark.createDataFrame([(i, str(i % 5)) for i in range(50)], "doc_id long, text string"), shards=3)
    assert few.groupBy("shard").agg(F.sum("size").alias("size")).agg(F.max("size")).first()[0] == 180


def test_mixture_meets_targets_and_passes_shortages_on(spark):
    rows = [(i, "t " * 10, "en" if i % 2 else "de", f"s{i % 4}") for i in range(2000)] + [(5000, "t " * 10, "fr", "s1"), (5001, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    domain = F.when(F.col("source").isin("s0", "s1"), "a").otherwise("b")
    found = mixture.mix(docs, domain, {"domain": {"a": 3.0}}, budget=20_000)
    tokens = {(r.domain, r.lang): r["count"] * 10 for r in found.where("doc.text is not null").groupBy("domain", "lang").count().collect()}
    # French can give 4 epochs of 10 tokens; its siblings share the rest of domain a's 15,000.
    assert tokens[("a", "fr")] == 40
    assert abs(tokens[("a", "en")] - 7480) <= 10 and abs(tokens[("a", "de")] - 7480) <= 10
    assert abs(tokens[("b", "en")] + tokens[("b", "de")] - 5000) <= 20
    again = mixture.mix(docs.repartition(7), domain, {"domain": {"a": 3.0}}, budget=20_000)
    assert found.select("doc.doc_id", "epoch").exceptAll(again.select("doc.doc_id", "epoch")).count() == 0
    assert mixture.mix(docs.limit(0), domain, {}).count() == 0


def test_mixture_matches_a_plain_plan(spark):
    rng = np.random.default_rng(4)
    rows = [(i, "t " * int(rng.choice([1, 20, 400])), "en", f"s{int(rng.integers(4)) if i > 3 else i}") for i in range(120)] + [(200, "t " * 9000, "en", "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    weights = {"s0": 5.0, "s2": 0.5}
    budget = {f"s{i}": 0.0 for i in range(4)}
    size = {s: sum(len(t.split()) for _, t, _, x in rows if x == s) for s in budget}
    left, open_ = 20_000.0, set(budget)
    while open_ and left > 1e-6:  # hand out by weight until all is placed or every source is full
        total, given = sum(weights.get(s, 1) for s in open_), left
        for s in sorted(open_):
            part = min(given * weights.get(s, 1) / total, 2 * size[s] - budget[s])
            budget[s], left = budget[s] + part, left - part
        open_ = {s for s in open_ if budget[s] < 2 * size[s] - 1e-6}
    found = mixture.mix(docs, F.lit("a"), {"source": weights}, budget=20_000, max_epochs=2).select("doc.doc_id", "source", "epoch", F.size(F.split(F.trim("doc.text"), " ")).alias("n")).toPandas()
    for s, target in budget.items():
        own = found[found["source"] == s]
        # The last epoch ends at the document boundary nearest to the target.
        assert abs(own["n"].sum() - target) <= max(len(t.split()) for _, t, _, x in rows if x == s) / 2 + 1
        assert not own.duplicated(["doc_id", "epoch"]).any() and own["epoch"].max() <= 2
        assert (own[own["epoch"] == 1]["doc_id"].nunique() == sum(x == s for *_, x in rows)) or own["epoch"].max() == 1


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (201, 200)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(51), 0), **dict.fromkeys(range(100, 130), 100), 200: 200, 201: 200}
