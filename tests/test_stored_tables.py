import pytest
from pyspark.sql import functions as F
from mendtable.sources import versioned
from mendtable.sources.tables import read_table


def files(spark, table):
    return set(versioned.read(spark, table).inputFiles())


def append(current, new):
    return new if current is None else current.unionByName(new, allowMissingColumns=True)


def test_merges_rewrite_only_the_buckets_they_touch(spark, tmp_path):
    table = str(tmp_path / "t")
    versioned.upsert(spark, table, spark.range(1000), append, "id", buckets=8)
    before = files(spark, table)
    versioned.upsert(spark, table, spark.createDataFrame([(5, "x")], "id long, note string"), append, "id")
    after = files(spark, table)
    assert len(before - after) == len(after - before) == 1 and len(before & after) == 7
    rows = versioned.read(spark, table)
    assert rows.count() == 1001 and rows.where("note = 'x'").count() == 1


def test_failed_merges_change_nothing(spark, tmp_path):
    table = str(tmp_path / "t")
    versioned.upsert(spark, table, spark.range(100), append, "id")
    before = files(spark, table)

    def fail(current, new):
        return current.select(F.when(F.col("id") == 50, F.raise_error(F.lit("broken"))).otherwise(F.col("id")).cast("long").alias("id"))

    with pytest.raises(Exception, match="broken"):
        versioned.upsert(spark, table, spark.range(100), fail, "id")
    with pytest.raises(ValueError, match="keys"):
        versioned.upsert(spark, table, spark.range(1), lambda current, new: spark.range(100), "id")
    assert files(spark, table) == before


def test_null_keys_and_empty_updates(spark, tmp_path):
    table = str(tmp_path / "t")
    none = spark.createDataFrame([], "id long")
    versioned.upsert(spark, table, none, append, "id")
    assert versioned.read(spark, table).count() == 0
    versioned.upsert(spark, table, spark.createDataFrame([(None,), (1,)], "id long"), append, "id")
    versioned.upsert(spark, table, none, append, "id")
    assert sorted(versioned.read(spark, table).collect(), key=str) == [(1,), (None,)]
