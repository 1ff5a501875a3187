"""Ship passengers: completeness, age imputation by several methods, pooled MICE, modes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendtable.operators import impute, models, profile
from mendtable.operators.mice import mice
from mendtable.operators.neighbors import knn_fill, nearest
from mendtable.sources import schemas
from mendtable.sources.tables import read_table

ID = "passenger_id"
NUMERIC = ["survived", "pclass", "age", "sibsp", "parch", "fare"]


def passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers")


def passenger_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    prof = profile.null_profile(passengers(spark, data_dir))
    return prof.select("column", "position", "non_null", "null_count",
                       (F.lit(100.0) * F.col("null_count") / F.col("rows")).alias("missing_percent"))


def embarked_mode_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null embarkation ports and decks take each column's most frequent value."""
    df = passengers(spark, data_dir)
    fills = {c: impute.mode_value(df, c) for c in ("embarked", "deck")}
    return df.select(ID, *[F.coalesce(F.col(c), F.lit(v)).alias(c) if v is not None else F.col(c)
                           for c, v in fills.items()])


def category_votes(df: DataFrame, column: str, k: int = 3) -> DataFrame:
    """(passenger_id, column, imputed, votes): the commonest ``column`` among the k most similar passengers.

    Similarity counts the scaled numeric columns that both passengers have.  A tie goes to the
    value of the nearest neighbour.  Without any known value, imputed is null and votes is 0.
    """
    receivers, donors = df.where(F.col(column).isNull()), df.where(F.col(column).isNotNull())
    out = receivers.select(ID, F.lit(column).alias("column"))
    if donors.isEmpty():
        return out.select("*", F.lit(None).cast("string").alias("imputed"), F.lit(0).alias("votes"))
    near = nearest(receivers, donors, ID, NUMERIC, k, carry=[column], decimals=9)
    votes = near.groupBy("rid", F.col(f"c_{column}").alias("value")).agg(F.count(F.lit(1)).cast("int").alias("votes"), F.min("rank").alias("first"))
    best = votes.groupBy(F.col("rid").alias(ID)).agg(F.max(F.struct("votes", -F.col("first"), "value")).alias("best"))
    return out.join(best, ID, "left").select(ID, "column", F.col("best.value").alias("imputed"), F.coalesce("best.votes", F.lit(0)).alias("votes"))


def passenger_category_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing embarkation ports and decks, filled by a vote of the three most similar passengers."""
    df = passengers(spark, data_dir)
    stats = df.agg(*[f(c).alias(f"{name}_{c}") for c in NUMERIC for name, f in (("mean", F.avg), ("std", F.stddev_pop))]).first()
    scaled = df.select(ID, "embarked", "deck", *[
        ((F.col(c) - F.lit(stats[f"mean_{c}"])) / F.lit(stats[f"std_{c}"] or 1.0)).cast("double").alias(c) for c in NUMERIC]).persist()
    return category_votes(scaled, "embarked").unionByName(category_votes(scaled, "deck"))


def passenger_correlation_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise correlations on all rows against rows with age, and their difference."""
    df = passengers(spark, data_dir)
    full = profile.correlation_long(df, NUMERIC).withColumnsRenamed({"n": "n_full", "corr": "full"})
    comp = profile.correlation_long(df.where(F.col("age").isNotNull()), NUMERIC).withColumnsRenamed(
        {"n": "n_complete", "corr": "complete"})
    return full.join(comp, ["col_a", "col_b"]).select(
        "col_a", "col_b", "n_full", "n_complete", "full", "complete", (F.col("full") - F.col("complete")).alias("shift"))


def completed_ages(spark: SparkSession, data_dir: str, mice_datasets: int = 4, seed: int = 1) -> DataFrame:
    """Long table (method, dataset, passenger_id, age, filled) of every completed age column."""
    df = passengers(spark, data_dir).select(ID, *NUMERIC).persist()
    receivers = df.where(F.col("age").isNull())
    donors = df.where(F.col("age").isNotNull())
    median = impute.column_stat(df, "age", "median")
    filled = F.col("age").isNull()
    parts = [
        df.select(F.lit("constant").alias("method"), F.lit(0).alias("dataset"), ID,
                  F.coalesce("age", F.lit(100.0)).alias("age"), filled.alias("filled")),
        df.select(F.lit("median").alias("method"), F.lit(0).alias("dataset"), ID,
                  F.coalesce("age", F.lit(median)).alias("age"), filled.alias("filled")),
    ]
    knn = knn_fill(receivers, donors, ID, NUMERIC, "age", 3)
    parts.append(df.join(knn, ID, "left").select(F.lit("knn").alias("method"), F.lit(0).alias("dataset"), ID,
                                                 F.coalesce("age", "imputed").alias("age"), filled.alias("filled")))
    completed = mice(df, ID, NUMERIC, datasets=mice_datasets, sweeps=10, candidates=5, seed=seed)
    parts.append(completed.select(F.lit("mice").alias("method"), "dataset", ID, "age",
                                  F.col("__miss_age").alias("filled")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def passenger_age_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of each completed age column: constant 100, median, 3-NN, four MICE datasets."""
    ages = completed_ages(spark, data_dir)
    return ages.groupBy("method", "dataset").agg(
        F.count("age").alias("n"), F.count_if("filled").alias("n_filled"), F.avg("age").alias("mean"),
        F.stddev_samp("age").alias("std"), F.min("age").alias("min"), F.median("age").alias("median"),
        F.max("age").alias("max"))


def age_datasets(df: DataFrame, datasets: int) -> DataFrame:
    """Chained-equation completions of the passenger table, in one long table keyed by dataset."""
    return mice(df.select(ID, *NUMERIC), ID, NUMERIC, datasets=datasets, sweeps=10, candidates=3, seed=1)


def age_mice_pooled(spark: SparkSession, data_dir: str, datasets: int = 50) -> DataFrame:
    """Fifty MICE completions (3-candidate matching) of each missing age, pooled by averaging."""
    return (age_datasets(passengers(spark, data_dir), datasets).where("__miss_age").groupBy(ID)
            .agg(F.sort_array(F.collect_list(F.struct("dataset", "age"))).alias("d"))
            .select(ID, F.transform("d", lambda x: x["age"]).alias("draws"))
            .withColumns({"pooled": F.aggregate("draws", F.lit(0.0), lambda a, x: a + x) / F.size("draws")})
            .withColumn("spread", F.sqrt(F.aggregate("draws", F.lit(0.0), lambda a, x: a + (x - F.col("pooled")) * (x - F.col("pooled")))
                                         / (F.size("draws") - 1))))


def pooled_fits(observed: DataFrame, completed: DataFrame, predictors: list[str], target: str, datasets: int, only_gaps: bool = False) -> DataFrame:
    """Least squares on each completed dataset, pooled so that errors include what the gaps leave open.

    One row per term.  The variance of a pooled estimate is the mean variance within datasets plus
    (1 + 1/datasets) times the variance between them.  complete_case is the same fit on the rows of
    ``observed`` without gaps.  If a dataset can't be fitted, its entries and the pooled values are null.

    With ``only_gaps``, ``completed`` holds only the rows that have gaps in ``observed``.  The others, alike in all
    datasets, are then summed up once.
    """
    columns = [*predictors, target]
    whole = models.moments(observed.withColumn("dataset", F.lit(0)), columns, "dataset").get(0)
    found = models.moments(completed, columns, "dataset")
    if only_gaps:
        found = {d: both for d in range(datasets) if (both := models.joined_moments(whole, found.get(d)))}
    alone = models.least_squares_errors(whole) if whole else None
    fits = {d: models.least_squares_errors(m) for d, m in found.items()}
    rows = []
    for i, term in enumerate(["intercept", *predictors]):
        estimates, variances = ([float(fits[d][part][i]) if fits.get(d) else None for d in range(datasets)] for part in (0, 1))
        pooled = (None, None, None, None)
        if None not in estimates:
            within, between = float(np.mean(variances)), float(np.var(estimates, ddof=1))
            pooled = (float(np.mean(estimates)), within, between, float(np.sqrt(within + (1 + 1 / datasets) * between)))
        rows.append((term, float(alone[0][i]) if alone else None, estimates, variances, *pooled))
    return observed.sparkSession.createDataFrame(
        rows, "term string, complete_case double, estimates array<double>, variances array<double>, "
              "estimate double, within double, between double, std_error double")


def pooled_survival_model(spark: SparkSession, data_dir: str, datasets: int = 50) -> DataFrame:
    """Survival explained by class, age, family and fare, pooled over fifty completions of age."""
    df = passengers(spark, data_dir)
    filled = age_datasets(df, datasets).where(" or ".join(f"__miss_{c}" for c in NUMERIC))
    return pooled_fits(df, filled, ["pclass", "age", "sibsp", "parch", "fare"], "survived", datasets, only_gaps=True)


def age_imputed_distributions(spark: SparkSession, data_dir: str, width: float = 5.0) -> DataFrame:
    """Five-year histograms (as shares) of observed and of every completed age series."""
    df = passengers(spark, data_dir)
    ages = completed_ages(spark, data_dir)
    lo = df.agg(F.min("age")).first()[0]
    observed = df.where(F.col("age").isNotNull()).select(
        F.lit("observed").alias("method"), F.lit(0).alias("dataset"), "age")
    series = observed.unionByName(ages.select("method", "dataset", "age")).where(F.col("age").isNotNull())
    b = F.floor((F.col("age") - F.lit(lo)) / F.lit(width)).cast("int")
    counts = series.groupBy("method", "dataset", b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    from pyspark.sql import Window
    return counts.select("method", F.col("dataset").cast("int").alias("dataset"), "bin",
                         (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_lo"), "count",
                         (F.col("count") / F.sum("count").over(Window.partitionBy("method", "dataset"))).alias("share"))


# ---------------------------------------------------------------- the same results as SQL (DuckDB dialect)

PASSENGER_COLUMNS = schemas.PASSENGERS.fieldNames()

PASSENGER_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", {i + 1} AS position, count({c})::BIGINT AS non_null, "
    f"count_if({c} IS NULL)::BIGINT AS null_count, 100.0 * count_if({c} IS NULL) / count(*) AS missing_percent "
    f"FROM passengers" for i, c in enumerate(PASSENGER_COLUMNS))
