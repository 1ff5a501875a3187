import zipfile

import numpy as np
from pyspark.sql import types as T

from mendtable.operators.distributions import kernel_density
from mendtable.sources import csvfiles


def test_archives_of_many_files_keep_text_exactly(spark, tmp_path):
    schema = T.StructType().add("a", T.IntegerType()).add("b.c", T.StringType()).add("late", T.DoubleType())
    with zipfile.ZipFile(tmp_path / "one.zip", "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("deep/x.csv", 'b.c,a,extra\n"",1,z\n,2,z\nNA,,z\n" two\nlines ",4,z\n')
        archive.writestr("y.CSV", "late,a\r\n" + "".join(f"{i}.5,{i}\r\n" for i in range(25_000)))
        archive.writestr("empty.csv", "")
        archive.writestr("notes.txt", "a\n7\n")
    with zipfile.ZipFile(tmp_path / "none.zip", "w"):
        pass
    rows = csvfiles.read_zipped_csv(spark, str(tmp_path), schema)
    assert rows.rdd.getNumPartitions() > 1
    got = [tuple(r) for r in rows.collect()]
    assert sorted((r for r in got if r[2] is None), key=str) == sorted(
        [(1, "", None), (2, None, None), (None, "NA", None), (4, " two\nlines ", None)], key=str)
    assert sorted(r[0] for r in got if r[2] is not None) == list(range(25_000))


def test_folders_without_packed_tables_give_no_rows(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "none.zip", "w"):
        pass
    assert csvfiles.read_zipped_csv(spark, str(tmp_path), T.StructType().add("a", T.IntegerType())).count() == 0


def test_densities_equal_the_sum_of_all_kernels(spark):
    rng = np.random.default_rng(3)
    # The second group's outlier leaves grid points that no kernel reaches.
    groups = {"even": rng.normal(size=300).round(1), "far": np.append(rng.normal(size=3000) / 1000, 1e3), "same": np.ones(5), "one": np.ones(1)}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("even", None), (None, 1.0), ("void", None)]
    got = kernel_density(spark.createDataFrame(rows, "kind string, depth double"), "kind", "depth").toPandas()
    assert sorted(got["kind"].unique()) == ["even", "far"] and len(got) == 200
    for g, found in got.groupby("kind"):
        x, found = groups[g], found.sort_values("point")
        h = x.std(ddof=1) * len(x) ** -0.2
        grid = np.linspace(x.min() - 2 * h, x.max() + 2 * h, 100)
        kernels = np.exp(-((grid[:, None] - x) / h) ** 2 / 2).sum(axis=1) / (len(x) * h * np.sqrt(2 * np.pi))
        np.testing.assert_allclose(found["depth"], grid, rtol=1e-9)
        np.testing.assert_allclose(found["density"], kernels, rtol=1e-6, atol=1e-300)
        assert (found["n"] == len(x)).all()
