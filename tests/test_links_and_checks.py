import datetime as dt
import math
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from mendtable.operators.joins import shared_join
from mendtable.plans import flight_checks, quakes
from mendtable.session import run_dir
from mendtable.sources.tables import read_table


def test_shared_joins_keep_every_pair_once(spark):
    left = spark.createDataFrame([("hot", i) for i in range(30)] + [("a", 1), ("b", 2), (None, 3)], "k string, l int")
    right = spark.createDataFrame([("hot", i) for i in range(100)] + [("hot", 1), ("a", 1), ("c", 2), (None, 3)], "k string, r int")
    got = shared_join(left, right, ["k"], rows_per_part=7)
    assert sorted(got.collect()) == sorted(left.join(right, "k").collect())


def test_shared_joins_send_neither_side_to_the_driver(spark):
    folder = run_dir(spark, "shared_join_test")
    spark.range(100).selectExpr("id % 7 as k", "id as l").write.parquet(folder)
    rows = spark.read.parquet(folder)
    repeated = rows.select("k", "l", F.explode(F.sequence(F.lit(1), F.lit(50))).alias("copy"))
    plan = shared_join(repeated, rows.withColumnRenamed("l", "r"), ["k"])._jdf.queryExecution().sparkPlan()
    assert plan.nodeName() == "Project" and plan.children().head().nodeName() == "SortMergeJoin"


def test_aftershocks_equal_a_search_of_all_quakes(spark):
    rng = np.random.default_rng(8)
    start = dt.datetime(2024, 1, 1)
    # A swarm, the date line, a pole, and ties in magnitude and time.
    centres = [(10, 20), (0, 179.9), (0, -179.9), (89.9, 0), (89.9, 180)]
    rows = []
    for i in range(400):
        lat, lon = centres[i % 5]
        lat, lon = min(90.0, lat + rng.normal() / 2), lon + rng.normal() / 2
        rows.append((f"q{i:03}", start + dt.timedelta(days=int(rng.integers(120)), hours=int(rng.integers(3))), float(lat), float(lon),
                     None if i % 50 == 7 else float(rng.integers(2, 7))))
    got = {r.quake_id: r for r in quakes.link_aftershocks(spark.createDataFrame(
        rows, "quake_id string, time timestamp_ntz, latitude double, longitude double, magnitude double")).collect()}

    def km(a, b):
        u, v = (np.array([math.cos(math.radians(p[2])) * math.cos(math.radians(p[3])),
                          math.cos(math.radians(p[2])) * math.sin(math.radians(p[3])), math.sin(math.radians(p[2]))]) for p in (a, b))
        return 6371 * 2 * math.asin(min(1.0, float(np.linalg.norm(u - v)) / 2))

    after = defaultdict(int)
    for q in rows:
        near = [(-m[4], m[1], m[0], km(q, m)) for m in rows if q[4] is not None and m[4] is not None and m[4] > q[4]
                and dt.timedelta(0) < q[1] - m[1] <= dt.timedelta(days=30) and km(q, m) <= 100]
        if near:
            _, when, name, far = min(near)
            after[name] += 1
            r = got[q[0]]
            assert r.mainshock_id == name and abs(r.distance_km - far) < 1e-6
            assert abs(r.days_after - (q[1] - when).total_seconds() / 86400) < 1e-9
        else:
            assert got[q[0]].mainshock_id is None
    assert len(got) == 400 and sum(after.values()) > 100
    assert all(r.aftershocks == after[name] for name, r in got.items())


def test_gate_names_each_fault(spark, sf001):
    good = read_table(spark, sf001, "flights").limit(1).withColumns({c: F.lit(v) for c, v in {
        "Year": 2024, "Month": 2, "DayofMonth": 29, "DayOfWeek": 4, "Cancelled": 0.0, "Diverted": 0.0, "DepTime": 900.0, "ArrTime": 1000.0,
        "TaxiOut": 10.0, "AirTime": 40.0, "TaxiIn": 10.0, "ActualElapsedTime": 60.0, "Distance": 300.0, "ArrDelay": 20.0, "DepDelay": 5.0,
        "CarrierDelay": 20.0, "WeatherDelay": 0.0, "NASDelay": 0.0, "SecurityDelay": 0.0, "LateAircraftDelay": 0.0, "Reporting_Airline": "NA"}.items()})
    good = good.withColumn("CancellationCode", F.lit(None).cast("string"))
    none = F.lit(None).cast("double")
    cases = [({}, []), ({"Month": F.lit(13)}, ["date"]), ({"DayofMonth": F.lit(30)}, ["date"]), ({"DayOfWeek": F.lit(7)}, ["date"]),
             ({"TaxiIn": none}, ["missing"]), ({"TaxiIn": none, "Diverted": F.lit(1.0)}, []), ({"Cancelled": F.lit(1.0)}, ["cancelled"]),
             ({"ActualElapsedTime": F.lit(61.0)}, ["elapsed"]), ({"CarrierDelay": none}, ["cause"]), ({"ArrDelay": F.lit(14.0)}, []),
             ({"Distance": F.lit(500.0)}, ["speed"]), ({"AirTime": F.lit(0.0)}, ["elapsed", "speed"]), ({"Reporting_Airline": F.lit("na")}, ["carrier"])]
    rows = None
    for i, (change, _) in enumerate(cases):
        row = good.withColumns({"record_id": F.lit(i).cast("long"), **change})
        rows = row if rows is None else rows.unionByName(row)
    fleet = spark.createDataFrame([("NA",), ("NA",), (None,)], "CARRIER string")
    got = {r.record_id: r.faults for r in flight_checks.with_faults(rows, fleet).collect()}
    assert [got[i] for i in range(len(cases))] == [faults for _, faults in cases]


def test_delay_forecasts_beat_the_departure_delay(spark, data_root):
    out = run_dir(spark, "test_forecast")
    got = flight_checks.arrival_delay_forecast(spark, f"{data_root}/sf0.01", out)
    flights = read_table(spark, f"{data_root}/sf0.01", "flights").where("Month > 10 and TaxiOut is not null")
    assert got.count() == flights.select("record_id").distinct().count() and got.where("forecast is null or isnan(forecast)").count() == 0
    errors = spark.read.parquet(f"{out}/rmse").first()
    assert errors.forecast_rmse < 0.9 * errors.baseline_rmse
