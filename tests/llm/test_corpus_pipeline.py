import os
from collections import Counter

import numpy as np

import corpus_pipeline

SCHEMA = "doc_id long, text string"


def _prose(seed, mark=""):
    return " ".join([*np.random.default_rng(seed).choice([f"w{i}" for i in range(400)], 40), mark])


def test_repeated_rows_and_null_ids_leave_one_copy(spark):
    a, b, c = map(_prose, range(3))
    docs = spark.createDataFrame([(1, a), (1, a), (None, b), (None, b), (7, c), (5, c), (None, c), (5, _prose(3))], SCHEMA)
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (None, b), (5, c), (5, _prose(3))], key=str)


def test_rejected_documents_take_no_others_along(spark, tmp_path):
    rated = [(i, _prose(i, "fine" if i % 2 else "awful")) for i in range(400)]
    spark.createDataFrame([(i, i % 2, 1 - i % 2) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, _prose(1000))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    odd = [(None, _prose(1001, "awful")), (None, _prose(1002, "fine")), (900, _prose(1003, "awful")), (900, _prose(1004, "fine"))]
    good = corpus_pipeline.keep_good(spark, spark.createDataFrame([*rated, *odd], SCHEMA), str(tmp_path))
    assert {r.text for r in good.where("doc_id is null or doc_id = 900").collect()} == {odd[1][1], odd[3][1]}
    odd = [(None, _prose(1000)), (None, _prose(1001)), (900, _prose(1000)), (900, _prose(1002))]
    clean = corpus_pipeline.drop_benchmarks(spark, spark.createDataFrame(odd, SCHEMA), str(tmp_path))
    assert {(r.doc_id, r.text) for r in clean.collect()} == {odd[1], odd[3]}


def _tables(spark, folder, docs, labels, benchmark):
    for name, rows, schema in (("documents", docs, "doc_id long, text string, lang string, source string, n_chars long, row_key int"),
                               ("labels", labels, "doc_id long, quality int, toxic int"), ("benchmark", benchmark, "item_id long, text string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_run_applies_every_stage(spark, tmp_path):
    """Toxic, copied and benchmark documents go, the rest is mixed and placed; a column named row_key means nothing."""
    texts = [_prose(i, "awful" if i % 4 == 0 else "fine") for i in range(300)]
    texts += [texts[1], texts[1].replace("fine", "good"), _prose(1000), None, ""]
    docs = [(i, t, "en" if i % 3 else "de", f"s{i % 5}", len(t or ""), 7) for i, t in enumerate(texts)]
    folder = _tables(spark, tmp_path / "in", docs, [(i, int(i % 4 > 0), int(i % 4 == 0)) for i in range(300)], [(1, _prose(1000))])
    shared = spark.conf.get("spark.checkpoint.dir").removeprefix("file:")
    before = {d for d, _, files in os.walk(shared) if files}
    found = corpus_pipeline.run(spark, folder).toPandas()
    kept = Counter(found["doc_id"])
    clean = [i for i in range(300) if i % 4]
    assert sum(i in kept for i in clean) >= 0.9 * len(clean)
    assert not set(kept) & {i for i in range(300) if i % 4 == 0} and not set(kept) & {300, 301, 302}
    for _, shard in found.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    # Only the result is left in the shared folder.
    assert len({d for d, _, files in os.walk(shared) if files} - before) == 1


def test_run_on_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, _tables(spark, tmp_path, [], [], [])).count() == 0
    docs = [(i, _prose(i), "en", "s1", 1, 1) for i in range(5)]
    assert {r.doc_id for r in corpus_pipeline.run(spark, _tables(spark, tmp_path / "unlabelled", docs, [], [])).collect()} == set(range(5))
