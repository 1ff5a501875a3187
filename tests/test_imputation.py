import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from mendtable.plans.inventory import fill_group_median


def test_group_median_fill(spark):
    df = spark.createDataFrame([("a", 10.0), ("a", 20.0), ("a", None), ("b", None), (None, 7.0), (None, None)],
                               "k string, v double")
    got = [r.v for r in fill_group_median(df, "k", ["v"]).orderBy(F.col("k").asc_nulls_last(), F.col("v").asc_nulls_last()).collect()]
    assert sorted([x for x in got if x is not None]) == [7.0, 10.0, 15.0, 20.0]
    assert got.count(None) == 2


def brute_knn(pdf, feats, target, k):
    R = pdf[pdf[target].isna()]
    D = pdf[pdf[target].notna()]
    RA, DA = R[feats].to_numpy(), D[feats].to_numpy()
    out = {}
    for i, rid in enumerate(R.id):
        both = ~np.isnan(RA[i]) & ~np.isnan(DA)
        s = both.sum(1)
        diff = np.where(both, RA[i] - DA, 0.0)
        dist = np.where(s > 0, np.sqrt(len(feats) / np.maximum(s, 1) * (diff ** 2).sum(1)), np.inf)
        order = np.lexsort((D.id.to_numpy(), dist))
        sel = [j for j in order[:k] if np.isfinite(dist[j])]
        out[rid] = D[target].to_numpy()[sel].mean() if sel else D[target].mean()
    return pd.Series(out)
