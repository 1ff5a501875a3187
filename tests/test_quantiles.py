import numpy as np
import pandas as pd
import pytest
from mendtable.plans import flights, quakes


def test_flight_box_stats_match_pandas(spark, sf001):
    table = flights.with_speed(flights.flights(spark, sf001)).toPandas()
    for r in flights.flight_box_stats(spark, sf001).collect():
        v = table[r.column].astype(float).replace([np.inf, -np.inf], np.nan).dropna()
        q1, median, q3 = v.quantile([0.25, 0.5, 0.75])
        inside = v[(v >= q1 - 1.5 * (q3 - q1)) & (v <= q3 + 1.5 * (q3 - q1))]
        assert (r.q1, r.median, r.q3, r.lower_whisker, r.upper_whisker) == pytest.approx((q1, median, q3, inside.min(), inside.max()))
        assert (r.n, r.n_excluded, r.n_low, r.n_high) == (len(v), len(table) - len(v), (v < inside.min()).sum(), (v > inside.max()).sum())


def test_quake_summary_matches_pandas(spark, sf001):
    table = quakes.quakes(spark, sf001).toPandas()
    for r in quakes.quake_summary(spark, sf001).collect():
        v = table[r.column].dropna()
        assert r["count"] == len(v)
        if r.top is not None:
            counts = v.value_counts()
            assert (r.unique, r.freq, r.top) == (v.nunique(), counts.max(), min(counts[counts == counts.max()].index))
        else:
            v = v.astype("datetime64[us]").astype("int64") / 1e6 if v.dtype.kind == "M" else v.astype(float)
            assert (r["mean"], r["std"], r["min"], r.p25, r.p50, r.p75, r["max"]) == pytest.approx((v.mean(), v.std(), v.min(), *v.quantile([0.25, 0.5, 0.75]), v.max()))


def test_flight_profile_matches_pandas(spark, sf001):
    table = flights.flights(spark, sf001).toPandas()
    for r in flights.flight_profile(spark, sf001).collect():
        v = table[r.column].dropna().astype(float)
        assert (r["count"], r.unique_val, r.p50, r.missing_fraction) == pytest.approx((len(v), v.nunique(), v.median(), 1 - len(v) / len(table)))
