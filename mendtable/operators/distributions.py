"""Distribution tables: the numbers behind histograms, box plots, densities and joint plots.

Each function needs only a few scalars per column (extremes, quartiles) before the
counting pass, so the data is read at most twice and only bin counts are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendtable.operators.profile import to_long
from mendtable.operators.quantiles import exact_quantiles


def _bins_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "column string, bin int, lo double, hi double")


def column_ranges(df: DataFrame, columns: Sequence[str], finite_only: bool = False) -> dict:
    """{column: (n, min, max)} over non-null (and, optionally, finite) values."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        if finite_only:
            x = F.when(~F.isnan(x) & (F.abs(x) != float("inf")), x)
        aggs += [F.count(x).alias(f"{c}__n"), F.min(x).alias(f"{c}__lo"), F.max(x).alias(f"{c}__hi")]
    row = df.agg(*aggs).first()
    return {c: (row[f"{c}__n"], row[f"{c}__lo"], row[f"{c}__hi"]) for c in columns}


def equal_width_edges(lo: float, hi: float, bins: int) -> tuple[float, float, int]:
    """(lo, hi, bins), widened by 0.5 each way when lo == hi."""
    if lo == hi:
        return lo - 0.5, hi + 0.5, bins
    return lo, hi, bins


def bin_index(x, lo: float, hi: float, bins: int):
    """Bin 0..bins-1 of ``x`` in equal-width bins on [lo, hi]; the maximum joins the last bin."""
    width = (hi - lo) / bins
    near = F.least(F.floor((x - F.lit(lo)) / F.lit(width)), F.lit(bins - 1))
    # The quotient is rounded, so a value next to an edge may belong one bin lower or higher.
    return (near - F.when(x < F.lit(lo) + near * F.lit(width), 1).otherwise(0)
            + F.when((near < bins - 1) & (x >= F.lit(lo) + (near + 1) * F.lit(width)), 1).otherwise(0)).cast("int")


def histogram(df: DataFrame, spec: dict[str, int], with_share: bool = True) -> DataFrame:
    """Equal-width histograms, empty bins included: (column, bin, lo, hi, count[, share]).

    ``spec`` maps a column to its number of bins.  Nulls are dropped first; bins span the
    column's minimum to maximum, the last bin holding the maximum.
    """
    spark = df.sparkSession
    columns = list(spec)
    ranges = column_ranges(df, columns)
    grid, parts = [], []
    for c in columns:
        n, lo, hi = ranges[c]
        if not n:
            continue
        lo, hi, b = equal_width_edges(lo, hi, spec[c])
        w = (hi - lo) / b
        grid += [(c, i, lo + i * w, lo + (i + 1) * w if i < b - 1 else hi) for i in range(b)]
        x = F.col(c).cast("double")
        parts.append(F.when(x.isNotNull(), F.struct(F.lit(c).alias("column"),
                                                   bin_index(x, lo, hi, b).alias("bin"))))
    if not parts:
        return _bins_frame(spark, []).withColumn("count", F.lit(0).cast("bigint"))
    counts = (df.select(F.explode(F.array_compact(F.array(*parts))).alias("cb"))
              .groupBy(F.col("cb.column").alias("column"), F.col("cb.bin").alias("bin"))
              .agg(F.count(F.lit(1)).alias("count")))
    out = (_bins_frame(spark, grid).join(counts, ["column", "bin"], "left")
           .withColumn("count", F.coalesce("count", F.lit(0)).cast("bigint")))
    if with_share:
        totals = spark.createDataFrame([(c, int(ranges[c][0])) for c in columns if ranges[c][0]],
                                       "column string, total bigint")
        out = out.join(F.broadcast(totals), "column").withColumn(
            "share", F.col("count") / F.col("total")).drop("total")
    return out


def auto_width_histogram(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Histogram whose width is the smaller of Sturges' and Freedman-Diaconis' rules.

    w = min((max - min) / (log2 n + 1), 2 IQR n^(-1/3)), the first term alone when IQR is
    0; b = ceil((max - min) / w) equal bins.  (column, bin, lo, hi, count, share).
    """
    spark = df.sparkSession
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.min(x).alias(f"{c}__lo"), F.max(x).alias(f"{c}__hi"),
                 F.percentile(x, F.array(F.lit(0.25), F.lit(0.75))).alias(f"{c}__q")]
    row = df.agg(*aggs).first()
    spec_rows, parts = [], []
    for c in columns:
        n, lo, hi, q = row[f"{c}__n"], row[f"{c}__lo"], row[f"{c}__hi"], row[f"{c}__q"]
        if not n:
            continue
        if lo == hi:
            lo, hi, b = lo - 0.5, hi + 0.5, 1
        else:
            sturges = (hi - lo) / (math.log2(n) + 1)
            iqr = q[1] - q[0]
            w = min(sturges, 2 * iqr * n ** (-1.0 / 3)) if iqr > 0 else sturges
            b = max(1, math.ceil((hi - lo) / w))
        wb = (hi - lo) / b
        spec_rows += [(c, i, lo + i * wb, lo + (i + 1) * wb if i < b - 1 else hi, n) for i in range(b)]
        x = F.col(c).cast("double")
        parts.append(F.when(x.isNotNull(), F.struct(F.lit(c).alias("column"),
                                                   bin_index(x, lo, hi, b).alias("bin"))))
    grid = spark.createDataFrame(spec_rows, "column string, bin int, lo double, hi double, total bigint")
    counts = (df.select(F.explode(F.array_compact(F.array(*parts))).alias("cb"))
              .groupBy(F.col("cb.column").alias("column"), F.col("cb.bin").alias("bin"))
              .agg(F.count(F.lit(1)).alias("count")))
    return (grid.join(counts, ["column", "bin"], "left")
            .select("column", "bin", "lo", "hi", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                    (F.coalesce("count", F.lit(0)) / F.col("total")).alias("share")))


def box_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts over finite non-null values.

    After the quartiles, one aggregate with the fences as literals finds the whiskers and
    counts outside them.
    """
    def finite(c):
        x = F.col(c).cast("double")
        return F.when(~F.isnan(x) & (F.abs(x) != float("inf")), x)

    aggs = []
    for c in columns:
        aggs += [F.count(F.lit(1)).alias(f"{c}__rows"), F.count(finite(c)).alias(f"{c}__n")]
    first = df.agg(*aggs).first()
    quartiles = exact_quantiles(df, {c: finite(c) for c in columns}, [0.25, 0.5, 0.75])
    aggs2, meta = [], {}
    for c in columns:
        q = quartiles[c]
        if q is None:
            meta[c] = None
            continue
        iqr = q[2] - q[0]
        lo_f, hi_f = q[0] - 1.5 * iqr, q[2] + 1.5 * iqr
        x = finite(c)
        inside = (x >= lo_f) & (x <= hi_f)
        meta[c] = (q, iqr)
        # The whiskers are the extreme values inside the fences, so values beyond the
        # whiskers are exactly the values beyond the fences.
        aggs2 += [F.min(F.when(inside, x)).alias(f"{c}__lw"), F.max(F.when(inside, x)).alias(f"{c}__uw"),
                  F.count_if(x < F.lit(lo_f)).alias(f"{c}__low"),
                  F.count_if(x > F.lit(hi_f)).alias(f"{c}__high")]
    second = df.agg(*aggs2).first() if aggs2 else None
    rows = []
    for c in columns:
        n, total = first[f"{c}__n"], first[f"{c}__rows"]
        if meta[c] is None:
            rows.append((c, n, total - n, None, None, None, None, None, None, 0, 0))
            continue
        q, iqr = meta[c]
        rows.append((c, n, total - n, q[0], q[1], q[2], iqr, second[f"{c}__lw"], second[f"{c}__uw"],
                     second[f"{c}__low"], second[f"{c}__high"]))
    return df.sparkSession.createDataFrame(
        rows, "column string, n bigint, n_excluded bigint, q1 double, median double, q3 double, "
              "iqr double, lower_whisker double, upper_whisker double, n_low bigint, n_high bigint")


def joint_histogram(df: DataFrame, x: str, y: str, bins: int = 50,
                    names: tuple[str, str] | None = None) -> DataFrame:
    """Non-empty cells of a bins x bins grid over rows where both values are present.

    (x_bin, y_bin, x_lo, y_lo, rows); summing over one index gives the other marginal.
    """
    both = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    r = both.agg(F.min(F.col(x).cast("double")).alias("xl"), F.max(F.col(x).cast("double")).alias("xh"),
                 F.min(F.col(y).cast("double")).alias("yl"), F.max(F.col(y).cast("double")).alias("yh")).first()
    xn, yn = names or ("x", "y")
    if r["xl"] is None:
        return both.sparkSession.createDataFrame(
            [], f"{xn}_bin int, {yn}_bin int, {xn}_lo double, {yn}_lo double, rows bigint")
    xl, xh, _ = equal_width_edges(r["xl"], r["xh"], bins)
    yl, yh, _ = equal_width_edges(r["yl"], r["yh"], bins)
    xb = bin_index(F.col(x).cast("double"), xl, xh, bins)
    yb = bin_index(F.col(y).cast("double"), yl, yh, bins)
    return (both.groupBy(xb.alias(f"{xn}_bin"), yb.alias(f"{yn}_bin")).agg(F.count(F.lit(1)).alias("rows"))
            .select(f"{xn}_bin", f"{yn}_bin",
                    (F.lit(xl) + F.col(f"{xn}_bin") * F.lit((xh - xl) / bins)).alias(f"{xn}_lo"),
                    (F.lit(yl) + F.col(f"{yn}_bin") * F.lit((yh - yl) / bins)).alias(f"{yn}_lo"),
                    "rows"))


#: Beyond this many bandwidths, exp(-d^2 / 2) is zero as a double.
KERNEL_REACH = 38.7


def kernel_density(df: DataFrame, group: str, value: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density per group on a grid of ``points``, bandwidth std * n^(-1/5).

    Equal values are counted first.  Each distinct value then meets only the grid points near enough for its
    kernel not to be zero, and the sums are partial aggregates, so a hot group spreads over all tasks.
    """
    x = F.col(value).cast("double")
    counted = (df.where(F.col(group).isNotNull() & x.isNotNull())
               .groupBy(F.col(group).alias("g"), x.alias("x")).agg(F.count(F.lit(1)).alias("c")))
    seen = df.where(F.col(group).isNotNull()).groupBy(F.col(group).alias("g"))
    grids = (seen.agg(F.count(x).alias("n"), F.stddev_samp(x).alias("sd"), F.min(x).alias("lo"), F.max(x).alias("hi"))
             .withColumn("h", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
             .where((F.col("n") >= 2) & (F.col("h") > 0))
             .select("g", "n", "h", (F.col("lo") - 2 * F.col("h")).alias("start"),
                     ((F.col("hi") - F.col("lo") + 4 * F.col("h")) / F.lit(points - 1)).alias("step")))
    at = F.col("start") + F.col("point") * F.col("step")
    place, reach = (F.col("x") - F.col("start")) / F.col("step"), KERNEL_REACH * F.col("h") / F.col("step")
    first, last = F.greatest(F.ceil(place - reach), F.lit(0)), F.least(F.floor(place + reach), F.lit(points - 1))
    near = (counted.join(grids, "g").withColumns({"first": first, "last": last}).where("first <= last")
            .select("g", "x", "c", "h", "start", "step", F.explode(F.sequence("first", "last")).alias("point")))
    sums = near.groupBy("g", "point").agg(F.sum(F.col("c") * F.exp(-F.pow((at - F.col("x")) / F.col("h"), 2) / 2)).alias("k"))
    grid = grids.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(points - 1).cast("long"))).alias("point"))
    density = F.coalesce("k", F.lit(0.0)) / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))
    return grid.join(sums, ["g", "point"], "left").select(
        F.col("g").alias(group), F.col("point").cast("int").alias("point"), at.alias(value), density.alias("density"), "n")
