"""Simple imputers and masks: constants, column statistics, modes, and held-out cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mendtable.functions.rowhash import uniform


def column_stat(df: DataFrame, column: str, stat: str) -> float | None:
    """'mean' or exact 'median' of the non-null values of a column."""
    x = F.col(column).cast("double")
    agg = {"mean": F.avg(x), "median": F.median(x)}[stat]
    return df.agg(agg).first()[0]


def fill_value(df: DataFrame, columns: Sequence[str], value) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in columns})


def mode_value(df: DataFrame, column: str):
    """Most frequent non-null value, ties by the smallest; a partial aggregate per value."""
    row = (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
           .agg(F.min_by(F.col(column), F.struct(-F.col("n"), F.col(column))).alias("m")).first())
    return row["m"] if row else None


def hide_where(df: DataFrame, column: str, condition: Column, truth: str = "truth",
               flag: str = "was_hidden") -> DataFrame:
    """Hide observed cells where ``condition`` holds, keeping the true value beside them."""
    hidden = F.coalesce(condition & F.col(column).isNotNull(), F.lit(False))
    return df.withColumns({truth: F.col(column), flag: hidden}).withColumn(
        column, F.when(F.col(flag), F.lit(None).cast(df.schema[column].dataType)).otherwise(F.col(column)))


def hide_at_rate(df: DataFrame, column: str, id_col: str, rate: float, seed: int = 42,
                 extra: Column | None = None, truth: str = "truth", flag: str = "was_hidden") -> DataFrame:
    """Hide observed cells where u(column, id) < rate (and ``extra`` holds)."""
    cond = uniform(column, id_col, seed) < rate
    if extra is not None:
        cond = extra & cond
    return hide_where(df, column, cond, truth, flag)


def score_fill(df: DataFrame, truth: str, fill: str, flag: str) -> DataFrame:
    """n_hidden, n_scored, RMSE and Pearson correlation over hidden cells with both values."""
    both = F.col(flag) & F.col(truth).isNotNull() & F.col(fill).isNotNull()
    t = F.when(both, F.col(truth))
    f = F.when(both, F.col(fill))
    err = t - f
    return df.agg(F.count_if(F.col(flag)).alias("n_hidden"), F.count_if(both).alias("n_scored"),
                  F.sqrt(F.avg(err * err)).alias("rmse"),
                  F.covar_samp(t, f).alias("_cov"), F.var_samp(t).alias("_vt"), F.var_samp(f).alias("_vf")).select(
        "n_hidden", "n_scored", "rmse",
        F.when((F.col("_vt") > 0) & (F.col("_vf") > 0),
               F.col("_cov") / F.sqrt(F.col("_vt") * F.col("_vf"))).alias("corr"))
