import math

from pyspark.sql import functions as F

from mendtable.functions import numeric, text
from mendtable.functions.rowhash import uniform
from mendtable.plans import inventory as inv


def one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_strip_removes_tabs_and_no_break_spaces(spark):
    got = one(spark, [("\ty ",), (" O ",), ("   ",), (None,)], "s string",
              text.upper_strip(F.col("s"), blank_as_null=True))
    assert got == ["Y", "O", None, None]


def test_model_standardise_examples(spark):
    rows = [("b-737-800-psgr",), ("B757-200-ALLPAX",), ("B707-320",), ("X-ALLPAX",), ("XPASSENGERONLY",), (None,)]
    got = one(spark, rows, "m string", inv.standardise_model_expr(F.col("m")))
    assert got == ["737-800", "757-200-ALL", "B707-320", "X-ALL", "XONLY", None]


def test_manufacturer_aliases(spark):
    rows = [(" theavionda co ",), ("AVIONDACO",), ("Bristar Industrie\t",), ("Unknown Co",), ("AVIONDA",), (None,)]
    got = one(spark, rows, "m string", text.canonicalize(F.col("m"), inv.MANUFACTURER_ALIASES))
    assert got == ["THEAVIONDA CO", "AVIONDA", "BRISTAR", "UNKNOWN CO", "AVIONDA", None]


def test_hhmm_and_speed(spark):
    assert one(spark, [(1330,), (945,), (2400,)], "x int", numeric.hhmm_to_hours(F.col("x"))) == [13.5, 9.75, 24.0]
    got = one(spark, [(500.0, 60.0), (100.0, 0.0), (100.0, None), (0.0, 0.0)], "d double, m double",
              numeric.rate_per_hour(F.col("d"), F.col("m")))
    assert abs(got[0] - 500.0) < 1e-9 and got[1] == math.inf and got[2] is None and got[3] is None


def test_clip_log1p_missing_is_zero(spark):
    pos, log = numeric.clip_log1p(F.col("x"))
    df = spark.createDataFrame([(-5.0,), (None,), (9.0,)], "x double").select(pos.alias("p"), log.alias("l"))
    rows = df.collect()
    assert [r.p for r in rows] == [0.0, 0.0, 9.0]
    assert abs(rows[2].l - math.log(10)) < 1e-12


def test_to_number_rejects_malformed(spark):
    got = one(spark, [(" 6.5 ",), ("",), ("n/a",), ("?",), ("6.5.1",), ("1d",), ("-1e3",), (None,)], "s string",
              text.to_number(F.col("s")))
    assert got == [6.5, None, None, None, None, None, -1000.0, None]


def test_uniform_matches_md5_definition(spark):
    import hashlib
    got = one(spark, [(7,)], "id long", uniform("sample", "id"))[0]
    want = int(hashlib.md5(b"42:sample:7").hexdigest()[:8], 16) / 2 ** 32
    assert got == want
