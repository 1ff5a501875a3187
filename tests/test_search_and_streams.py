import os

import numpy as np
from mendtable.plans.quakes import merge_latest
from mendtable.session import run_dir
from mendtable.sources import schemas, versioned
from mendtable.streaming import jobs


def test_versioned_upsert_is_idempotent(spark):
    table = run_dir(spark, "test_upsert")
    rows = spark.createDataFrame([("q1", 1, "2024-01-01"), ("q1", 2, "2024-01-03"), ("q2", 5, "2024-01-02")],
                                 "quake_id string, magnitude int, updated string")
    versioned.upsert(spark, table, rows, merge_latest, "quake_id")
    older = spark.createDataFrame([("q1", 9, "2024-01-02")], "quake_id string, magnitude int, updated string")
    versioned.upsert(spark, table, older, merge_latest, "quake_id")
    versioned.upsert(spark, table, rows, merge_latest, "quake_id")
    got = {r.quake_id: r.magnitude for r in versioned.read(spark, table).collect()}
    assert got == {"q1": 2, "q2": 5}


def test_stream_dedupe_survives_restart(spark, sf001):
    base = run_dir(spark, "test_stream")
    src = f"{base}/landing"
    inter = spark.read.parquet(os.path.join(sf001, "interactions.parquet"))
    a, b = inter.randomSplit([0.5, 0.5], seed=1)
    a.write.parquet(f"{src}/part1")
    jobs.interactions_ingest_stream(spark, src + "/*", f"{base}/out", f"{base}/ckpt")
    # Second delivery: new rows plus repeats of rows already ingested.
    b.unionByName(a.limit(50)).write.parquet(f"{src}/part2")
    jobs.interactions_ingest_stream(spark, src + "/*", f"{base}/out", f"{base}/ckpt")
    out = spark.read.parquet(f"{base}/out")
    assert out.count() == inter.distinct().count()
    assert out.exceptAll(inter.distinct()).count() == 0
