"""Column profiles computed in one pass of partial aggregates, returned in long form."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mendtable.operators.quantiles import counted_values, exact_quantiles

QUARTILES = (0.25, 0.5, 0.75)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Numeric (not boolean) columns in table order."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def to_long(wide: DataFrame, keys: Sequence[str], columns: Sequence[str],
            fields: Sequence[str], sep: str = "__") -> DataFrame:
    """Unpivot ``<column><sep><field>`` result columns into one row per column."""
    structs = [F.struct(F.lit(c).alias("column"),
                        *[F.col(f"`{c}{sep}{f}`").alias(f) for f in fields])
               for c in columns]
    return wide.select(*keys, F.inline(F.array(*structs)))


def describe(df: DataFrame, columns: Sequence[str], by: Sequence[str] = (),
             quantiles: Sequence[float] = QUARTILES,
             quantile_names: Sequence[str] = ("p25", "p50", "p75")) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quantiles and max per column.

    Whole columns get their quantiles by distributed selection.  With ``by``, the exact ``percentile`` keeps
    a value -> count map per group and column, so its memory grows with a group's distinct values.
    """
    aggs = []
    whole = {} if by else exact_quantiles(df, {c: F.col(c) for c in columns}, quantiles)
    for c in columns:
        x = F.col(c).cast("double")
        if by:
            q = F.percentile(x, F.array(*[F.lit(v) for v in quantiles]))
        else:
            q = F.array(*map(F.lit, whole[c])) if whole[c] else F.lit(None).cast("array<double>")
        aggs += [F.count(x).alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__std"), F.min(x).alias(f"{c}__min"),
                 F.max(x).alias(f"{c}__max"), q.alias(f"{c}__q")]
    wide = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    long = to_long(wide, list(by), columns, ["count", "mean", "std", "min", "q", "max"])
    return long.select(*by, "column", "count", "mean", "std", "min",
                       *[F.col("q")[i].alias(n) for i, n in enumerate(quantile_names)],
                       "max")


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column, position, null_count, non_null, rows) for every column, in table order."""
    columns = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in columns:
        aggs.append(F.count(F.col(f"`{c}`")).alias(f"{c}__non_null"))
    wide = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column"), F.lit(i + 1).alias("position"),
                        F.col(f"`{c}__non_null`").alias("non_null")) for i, c in enumerate(columns)]
    return (wide.select(F.col("__rows").alias("rows"), F.inline(F.array(*structs)))
            .select("column", "position", (F.col("rows") - F.col("non_null")).alias("null_count"),
                    "non_null", "rows"))


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact distinct non-null values per column, (column, distinct), from one exchange for all columns."""
    exact = all(isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType, T.IntegerType, T.ShortType, T.ByteType)) for c in columns)
    counts = counted_values(df, [F.col(c) for c in columns], "double" if exact else "string").groupBy("i").agg(F.count("*").alias("distinct"))
    names = df.sparkSession.createDataFrame(list(enumerate(columns)), "i int, column string")
    return names.join(counts, "i", "left").select("column", F.coalesce("distinct", F.lit(0)).alias("distinct"))


def value_counts(df: DataFrame, columns: Sequence[str], value_type: str = "double") -> DataFrame:
    """(column, value, n, share, rank) per non-null value of each column.

    Values of all columns share one type; ``rank`` 1 is the most frequent, ties by value.
    """
    from pyspark.sql import Window
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast(value_type).alias("value"))
        for c in columns])))
    counts = long.where(F.col("value").isNotNull()).groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column")
    return counts.select(
        "column", "value", "n",
        (F.col("n") / F.sum("n").over(w)).alias("share"),
        F.row_number().over(w.orderBy(F.desc("n"), F.asc("value"))).alias("rank"))


def adjusted_skewness(n: Column, g1: Column, m2_zero: Column) -> Column:
    """Bias-adjusted sample skewness from the population skewness g1 = m3 / m2^1.5."""
    nd = n.cast("double")
    return (F.when(n < 3, F.lit(None).cast("double"))
            .when(m2_zero, F.lit(0.0))
            .otherwise(g1 * F.sqrt(nd * (nd - 1)) / (nd - 2)))


def skewness_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, n, skewness) with the bias-adjusted estimator; 0 for constant, null for n < 3."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.skewness(x).alias(f"{c}__g1"),
                 (F.min(x) == F.max(x)).alias(f"{c}__const")]
    long = to_long(df.agg(*aggs), [], columns, ["n", "g1", "const"])
    return long.select("column", "n",
                       adjusted_skewness(F.col("n"), F.col("g1"), F.col("const")).alias("skewness"))


def correlation_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair with pairwise deletion.

    (col_a, col_b, n, corr).  Null, without an error, when n < 2 or a column is constant
    over the pair's rows; the diagonal is exactly 1 where defined.
    """
    aggs = []
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa = F.when(both, F.col(a).cast("double"))
        xb = F.when(both, F.col(b).cast("double"))
        aggs += [F.count(xa).alias(f"p{i}__n"), F.covar_samp(xa, xb).alias(f"p{i}__cov"),
                 F.var_samp(xa).alias(f"p{i}__va"), F.var_samp(xb).alias(f"p{i}__vb"),
                 (F.min(xa) == F.max(xa)).alias(f"p{i}__ca"),
                 (F.min(xb) == F.max(xb)).alias(f"p{i}__cb")]
    wide = df.agg(*aggs)
    structs = []
    for i, (a, b) in enumerate(pairs):
        n = F.col(f"p{i}__n")
        undefined = (n < 2) | F.col(f"p{i}__ca") | F.col(f"p{i}__cb")
        r = F.try_divide(F.col(f"p{i}__cov"), F.sqrt(F.col(f"p{i}__va") * F.col(f"p{i}__vb")))
        r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
        corr = F.when(undefined, F.lit(None).cast("double")).otherwise(
            F.lit(1.0) if a == b else r)
        structs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                n.alias("n"), corr.alias("corr")))
        if a != b:
            structs.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"),
                                    n.alias("n"), corr.alias("corr")))
    return wide.select(F.inline(F.array(*structs)))


def normality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """D'Agostino-Pearson omnibus test per column, from one aggregate of moments.

    skew = m3 / m2^1.5 and kurtosis = m4 / m2^2 - 3 (biased).  Z1 is the D'Agostino
    skewness score, Z2 the Anscombe-Glynn kurtosis score; K^2 = Z1^2 + Z2^2 and the
    p-value is the chi-square(2) tail exp(-K^2 / 2).  Needs n >= 8 and m2 > 0.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.skewness(x).alias(f"{c}__skew"),
                 F.kurtosis(x).alias(f"{c}__kurt"), (F.min(x) == F.max(x)).alias(f"{c}__const")]
    long = to_long(df.agg(*aggs), [], columns, ["n", "skew", "kurt", "const"])
    n = F.col("n").cast("double")
    g = F.col("skew")
    b2 = F.col("kurt") + 3.0
    y = g * F.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = F.sqrt(2.0 * (beta2 - 1)) - 1
    delta = 1.0 / F.sqrt(F.log(F.sqrt(w2)))
    alpha = F.sqrt(2.0 / (w2 - 1))
    yy = y / alpha
    z1 = delta * F.log(yy + F.sqrt(yy * yy + 1))
    e = 3.0 * (n - 1) / (n + 1)
    varb2 = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))
    xk = (b2 - e) / F.sqrt(varb2)
    sb1 = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * F.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6.0 + 8.0 / sb1 * (2.0 / sb1 + F.sqrt(1 + 4.0 / (sb1 * sb1)))
    term1 = 1 - 2.0 / (9.0 * a)
    denom = 1 + xk * F.sqrt(2.0 / (a - 4.0))
    ratio = (1 - 2.0 / a) / denom
    cube = F.signum(ratio) * F.pow(F.abs(ratio), 1.0 / 3.0)
    z2 = (term1 - cube) / F.sqrt(2.0 / (9.0 * a))
    k2 = z1 * z1 + z2 * z2
    ok = (F.col("n") >= 8) & ~F.col("const")
    return long.select(
        "column", F.col("n"),
        F.when(~F.col("const"), g).alias("skew"),
        F.when(~F.col("const"), F.col("kurt")).alias("kurtosis"),
        F.when(ok, k2).alias("statistic"),
        F.when(ok, F.exp(-k2 / 2.0)).alias("p_value"))
