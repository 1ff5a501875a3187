"""Tell random gaps from gaps that other columns explain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def missingness_drivers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For each incomplete column and each other column: does the other differ where the first is null?

    Returns incomplete, other, missing_percent, n_missing and n_observed (rows with ``other``
    present where ``incomplete`` is null or not), the means of ``other`` over both, and its
    correlation with the null flag.  A correlation is null where either side has one value only.
    Columns that are complete or wholly null are not reported as incomplete.

    Rows are first summed up per set of null columns, so the data is read once and all pairs
    of columns are built from that small table.
    """
    columns = list(columns)
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("other"), F.col(c).cast("double").alias("x")) for c in columns]))
    cells = df.select(F.array(*[F.col(c).isNull() for c in columns]).alias("gaps"), cells.alias("cell")).select("gaps", "cell.*")
    sums = cells.groupBy("gaps", "other").agg(
        F.count(F.lit(1)).alias("rows"), F.count("x").alias("n"), F.avg("x").alias("mean"), F.var_pop("x").alias("var"),
        F.min("x").alias("low"), F.max("x").alias("high"))
    pairs = sums.select("*", F.posexplode("gaps").alias("at", "gap")).withColumn(
        "incomplete", F.element_at(F.array(*[F.lit(c) for c in columns]), F.col("at") + 1)).where("incomplete != other")
    pair = Window.partitionBy("incomplete", "other")
    pairs = pairs.withColumn("centre", F.sum(F.col("n") * F.col("mean")).over(pair) / F.nullif(F.sum("n").over(pair), F.lit(0)))

    def mean_where(gap: F.Column) -> F.Column:
        return F.sum(F.when(gap, F.col("n") * F.col("mean"))) / F.nullif(F.sum(F.when(gap, F.col("n"))), F.lit(0))

    out = pairs.groupBy("incomplete", "other").agg(
        F.sum("rows").alias("rows"), F.sum(F.when(F.col("gap"), F.col("rows")).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.col("gap"), F.col("n")).otherwise(0)).alias("n_missing"),
        F.sum(F.when(F.col("gap"), 0).otherwise(F.col("n"))).alias("n_observed"),
        mean_where(F.col("gap")).alias("mean_missing"), mean_where(~F.col("gap")).alias("mean_observed"),
        F.sum(F.col("n") * (F.col("var") + F.pow(F.col("mean") - F.col("centre"), 2))).alias("squares"),
        F.min("low").alias("low"), F.max("high").alias("high")).where("nulls > 0 and nulls < rows")
    both = F.col("n_missing") * F.col("n_observed") / (F.col("n_missing") + F.col("n_observed"))
    r = (F.col("mean_missing") - F.col("mean_observed")) * F.sqrt(both / F.col("squares"))
    varied = (F.col("n_missing") > 0) & (F.col("n_observed") > 0) & (F.col("low") < F.col("high"))
    return out.select(
        "incomplete", "other", F.bround(100.0 * F.col("nulls") / F.col("rows"), 2).alias("missing_percent"),
        "n_missing", "n_observed", "mean_missing", "mean_observed",
        F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("correlation"))
