import math

import numpy as np
from pyspark.sql import functions as F

from mendtable.operators import distributions as dist
from mendtable.operators import profile
from mendtable.plans.inventory import null_cooccurrence
from mendtable.plans.quakes import duplicate_rows


def test_exact_median_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (9.0,), (None,)], "x double")
    d = profile.describe(df, ["x"]).first()
    assert d.p50 == 3.0 and d["count"] == 4 and d.min == 1.0 and d.max == 9.0


def test_adjusted_skewness_and_constant(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (4.0, 5.0), (9.0, 5.0), (30.0, 5.0)], "x double, c double")
    got = {r.column: r.skewness for r in profile.skewness_table(df, ["x", "c"]).collect()}
    assert abs(got["x"] - 1.899156) < 1e-6
    assert got["c"] == 0.0


def test_correlation_pairwise_and_constant(spark):
    df = spark.createDataFrame([(1.0, 1.0, 3.0), (2.0, 3.0, 3.0), (3.0, 2.0, 3.0), (4.0, None, 3.0)],
                               "a double, b double, c double")
    got = {(r.col_a, r.col_b): (r.n, r.corr) for r in profile.correlation_long(df, ["a", "b", "c"]).collect()}
    assert got[("a", "b")][0] == 3 and abs(got[("a", "b")][1] - 0.5) < 1e-12
    assert got[("a", "c")][1] is None and got[("c", "c")][1] is None
    assert got[("a", "a")][1] == 1.0


def test_histogram_last_bin_holds_max(spark):
    df = spark.createDataFrame([(0.0,), (4.0,), (10.0,), (None,)], "x double")
    rows = sorted(dist.histogram(df, {"x": 2}).collect(), key=lambda r: r.bin)
    assert [r["count"] for r in rows] == [2, 1]
    assert abs(sum(r.share for r in rows) - 1.0) < 1e-12


def test_duplicates_count_minus_one(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, None), (2, "a")], "k int, v string")
    assert duplicate_rows(df).count() == 2


def test_null_cooccurrence_sums_to_rows(spark):
    df = spark.createDataFrame([(None, None), (None, 1), (1, None), (1, 1), ("", 1)], "a string, b int")
    r = null_cooccurrence(df, [("a", "b")]).first()
    assert (r.both_null, r.only_first, r.only_second, r.neither) == (1, 1, 1, 2)


def test_normality_matches_numpy_formula(spark):
    rng = np.random.default_rng(3)
    x = rng.exponential(size=200)
    df = spark.createDataFrame([(float(v),) for v in x] + [(None,)], "x double")
    r = profile.normality(df, ["x"]).first()
    n = len(x)
    m = x.mean()
    m2, m3, m4 = ((x - m) ** 2).mean(), ((x - m) ** 3).mean(), ((x - m) ** 4).mean()
    g1, b2 = m3 / m2 ** 1.5, m4 / m2 ** 2
    y = g1 * math.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = -1 + math.sqrt(2 * (beta2 - 1))
    delta = 1 / math.sqrt(0.5 * math.log(w2))
    alpha = math.sqrt(2.0 / (w2 - 1))
    z1 = delta * math.log(y / alpha + math.sqrt((y / alpha) ** 2 + 1))
    e = 3.0 * (n - 1) / (n + 1)
    var = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    xk = (b2 - e) / math.sqrt(var)
    sb = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6.0 + 8.0 / sb * (2.0 / sb + math.sqrt(1 + 4.0 / sb ** 2))
    t1 = 1 - 2 / (9.0 * a)
    den = 1 + xk * math.sqrt(2 / (a - 4.0))
    z2 = (t1 - np.sign(den) * abs((1 - 2 / a) / abs(den)) ** (1 / 3.0)) / math.sqrt(2 / (9.0 * a))
    assert r.n == n and abs(r.statistic - (z1 * z1 + z2 * z2)) < 1e-8
