"""Jobs that explain gaps, enrich flights, vote on categories, pool models and test recommendations."""

import math

import numpy as np
import pandas as pd

from mendtable.operators.missingness import missingness_drivers
from mendtable.plans import flights, passengers


def test_missingness_drivers_agree_with_pandas(spark):
    rng = np.random.default_rng(3)
    df = pd.DataFrame({"a": rng.normal(size=400), "b": rng.normal(1e6, 2, size=400), "same": 0.1, "none": np.nan})
    df.loc[df["b"] > 1e6 + 1, "a"] = np.nan
    df.loc[rng.random(400) < 0.2, "b"] = np.nan
    table = spark.createDataFrame(df.astype(object).where(df.notna(), None).values.tolist(), "a double, b double, same double, none double")
    got = {(r.incomplete, r.other): r for r in missingness_drivers(table, df.columns).collect()}
    assert set(got) == {(i, o) for i in ("a", "b") for o in df.columns if i != o}
    for (i, o), r in got.items():
        gap, present = df[i].isna(), df[o].notna()
        assert (r.n_missing, r.n_observed) == ((gap & present).sum(), (~gap & present).sum())
        for mean, where in ((r.mean_missing, gap), (r.mean_observed, ~gap)):
            want = df[o][where].mean()
            assert mean is None if math.isnan(want) else math.isclose(mean, want, rel_tol=1e-12)
        if o in ("same", "none") or not (gap & present).any():
            assert r.correlation is None
        else:
            assert math.isclose(r.correlation, np.corrcoef(df[o][present], gap[present])[0, 1], rel_tol=1e-6)


def test_missing_percent_rounds_halves_to_even(spark):
    table = spark.range(800).selectExpr("if(id = 0, null, id) a", "id b")
    assert missingness_drivers(table, ["a", "b"]).first().missing_percent == 0.12


def test_fleet_enrichment_takes_the_latest_earlier_year(spark):
    df = spark.createDataFrame([(1, "NA", "N1", 2005), (2, "XX", "N1", 2001), (3, "B", None, 2005), (4, "B", "N9", 2005), (5, "B", "N1", 1990)],
                               "record_id long, Reporting_Airline string, Tail_Number string, Year long")
    fleet = spark.createDataFrame(
        [(2000, "NA", "Zed", "N1", 1990.0, None, "m2", "x"), (2000, "B", None, "N1", 1980.0, 5.0, "m1", None),
         (2004, "NA", "Abc", "N1", None, 7.0, "m3", "y"), (2006, None, "Q", "N1", 1.0, 1.0, "a", "a")],
        "YEAR int, CARRIER string, CARRIER_NAME string, TAIL_NUMBER string, MANUFACTURE_YEAR double, NUMBER_OF_SEATS double, MANUFACTURER string, MODEL string")
    got = {r.record_id: tuple(r)[4:] for r in flights.enrich_with_fleet(df, fleet).collect()}
    assert got == {
        1: (True, "Abc", True, 2004, True, None, 7.0, "m3", "y"),
        2: (False, None, True, 2000, False, 1980.0, 5.0, "m1", "x"),
        3: (True, None, False, None, None, None, None, None, None),
        4: (True, None, False, None, None, None, None, None, None),
        5: (True, None, True, None, None, None, None, None, None)}


def test_category_vote_agrees_with_brute_force(spark, sf001):
    df = passengers.passengers(spark, sf001).toPandas()
    x = df[passengers.NUMERIC].astype(float)
    x = ((x - x.mean()) / x.std(ddof=0).replace(0, 1)).to_numpy()
    want = {}
    for column in ("embarked", "deck"):
        donors = np.flatnonzero(df[column].notna())
        for i in np.flatnonzero(df[column].isna()):
            apart = x[donors] - x[i]
            both = ~np.isnan(apart)
            squared = np.round(6 / both.sum(1) * np.nansum(apart ** 2, axis=1), 9)
            near = donors[np.lexsort((df["passenger_id"].to_numpy()[donors], squared))[:3]]
            values = df[column].iloc[near].tolist()
            best = max(values, key=values.count)
            want[df["passenger_id"].iloc[i], column] = (best, values.count(best))
    got = {(r.passenger_id, r.column): (r.imputed, r.votes) for r in passengers.passenger_category_vote(spark, sf001).collect()}
    assert got == want


def test_category_vote_without_donors(spark):
    df = spark.createDataFrame([(1, None)], "passenger_id long, deck string")
    assert [tuple(r) for r in passengers.category_votes(df, "deck").collect()] == [(1, "deck", None, 0)]


def test_pooled_fits_agree_with_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(30, 10, size=(60, 2))
    y = [x @ [0.5, -2] + rng.normal(size=60) for _ in range(3)]
    completed = spark.createDataFrame([(d, *map(float, x[i]), float(y[d][i])) for d in range(3) for i in range(60)], "dataset int, a double, b double, y double")
    got = passengers.pooled_fits(completed.where("dataset = 0").drop("dataset"), completed, ["a", "b"], "y", 3).toPandas()
    design = np.column_stack([np.ones(60), x])
    coef = np.array([np.linalg.lstsq(design, v, rcond=None)[0] for v in y])
    var = np.array([((v - design @ c) ** 2).sum() / 57 * np.diag(np.linalg.inv(design.T @ design)) for v, c in zip(y, coef)])
    assert np.allclose(got["complete_case"], coef[0])
    assert np.allclose(np.stack(got["estimates"]), coef.T) and np.allclose(np.stack(got["variances"]), var.T)
    assert np.allclose(got["std_error"], np.sqrt(var.mean(0) + 4 / 3 * coef.var(0, ddof=1)))


def test_pooled_fits_take_rows_without_gaps_once(spark):
    rng = np.random.default_rng(8)
    rows = [(i, *map(float, rng.normal(50, 9, 2))) for i in range(90)]
    observed = spark.createDataFrame([(i, None if i < 20 else a, y) for i, a, y in rows], "id int, a double, y double")
    completed = spark.createDataFrame([(d, i, a + d if i < 20 else a, y) for d in range(3) for i, a, y in rows], "dataset int, id int, a double, y double")
    every = passengers.pooled_fits(observed, completed, ["a"], "y", 3).toPandas()
    gaps = passengers.pooled_fits(observed, completed.where("id < 20"), ["a"], "y", 3, only_gaps=True).toPandas()
    for c in ("complete_case", "estimate", "within", "between", "std_error"):
        assert np.allclose(every[c], gaps[c])
    assert np.allclose(np.stack(every["variances"]), np.stack(gaps["variances"]))


def test_dependent_columns_give_nulls(spark):
    df = spark.range(50).selectExpr("0 dataset", "id a", "2 * id + 1 b", "id % 7 y")
    got = passengers.pooled_fits(df, df, ["a", "b"], "y", 1).collect()
    assert [r.term for r in got] == ["intercept", "a", "b"]
    assert all(r.complete_case is None and r.estimates == [None] and r.std_error is None for r in got)
