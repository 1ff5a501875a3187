"""On-time flight records: profile, distributions, the analysis table, sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mendtable.functions.numeric import clip_log1p, hhmm_to_hours, rate_per_hour, weekday_name
from mendtable.functions.rowhash import uniform
from mendtable.operators import distributions as dist
from mendtable.operators import profile
from mendtable.operators.missingness import missingness_drivers
from mendtable.plans import inventory
from mendtable.session import run_dir
from mendtable.sources import schemas, versioned
from mendtable.sources.tables import read_table, write_csv, write_parquet

ID = "record_id"


def flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flights")


def numeric_features(df: DataFrame) -> list[str]:
    """The numeric flight columns other than the load id, in table order."""
    return profile.numeric_columns(df, exclude=(ID,))


def one_per_record(df: DataFrame) -> DataFrame:
    """One row per load id; rows sharing a load id are identical copies."""
    return df.dropDuplicates([ID])


def with_speed(df: DataFrame) -> DataFrame:
    return df.withColumn("speed", rate_per_hour(F.col("Distance"), F.col("AirTime")))


# ---------------------------------------------------------------- profiles

def carrier_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, spread, extremes and exact quartiles of both delays per carrier."""
    df = flights(spark, data_dir)
    return profile.describe(df, ["DepDelay", "ArrDelay"], by=["Reporting_Airline"])


def flight_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics, missing fraction, distinct count and a continuous/categorical label."""
    df = flights(spark, data_dir)
    cols = numeric_features(df)
    extra = profile.distinct_counts(df, cols).select("column", F.lit(df.count()).alias("__rows"), F.col("distinct").alias("unique"))
    desc = profile.describe(df, cols)
    return (desc.join(extra, "column")
            .select("column", "count", "mean", "std", "min", "p25", "p50", "p75", "max",
                    ((F.col("__rows") - F.col("count")) / F.col("__rows")).alias("missing_fraction"),
                    F.col("unique").alias("unique_val"),
                    F.when(F.col("unique") >= 100, "Continuous").otherwise("Categorical").alias("var_type")))


def _split_by_cardinality(df: DataFrame, cols: list[str], threshold: int = 100) -> tuple[list, list]:
    counts = {r["column"]: r["distinct"] for r in profile.distinct_counts(df, cols).collect()}
    categorical = [c for c in cols if counts[c] < threshold]
    continuous = [c for c in cols if counts[c] >= threshold]
    return categorical, continuous


def flight_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every value of the numeric columns with fewer than 100 distinct values."""
    df = flights(spark, data_dir)
    categorical, _ = _split_by_cardinality(df, numeric_features(df))
    return profile.value_counts(df, categorical)


def flight_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and percent (0-100) of every column, in table order."""
    prof = profile.null_profile(flights(spark, data_dir))
    return prof.select("column", "position", "null_count",
                       (F.lit(100.0) * F.col("null_count") / F.col("rows")).alias("missing_percent"),
                       "non_null")


def flight_null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per pattern of null columns; the pattern has one '1'/'0' per column after the id."""
    df = flights(spark, data_dir)
    cols = [c for c in df.columns if c != ID]
    pattern = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in cols])
    counts = df.groupBy(pattern.alias("pattern")).agg(F.count(F.lit(1)).alias("rows"))
    names = F.array(*[F.lit(c) for c in cols])
    return counts.select(
        "pattern",
        (F.length("pattern") - F.length(F.replace("pattern", F.lit("1"), F.lit("")))).cast("int").alias("n_null"),
        F.transform(F.filter(F.arrays_zip(names.alias("name"), F.split("pattern", "").alias("flag")),
                             lambda z: z["flag"] == "1"), lambda z: z["name"]).alias("null_columns"),
        "rows",
        (F.col("rows") / F.sum("rows").over(Window.partitionBy())).alias("share"))


def flight_missingness_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the gaps in each incomplete column depend on each other numeric column."""
    df = one_per_record(flights(spark, data_dir))
    return missingness_drivers(df, numeric_features(df))


def fast_flight_share(spark: SparkSession, data_dir: str, threshold: float = 650.0) -> DataFrame:
    """Share of all rows whose speed exceeds the threshold; infinite speeds count."""
    df = with_speed(flights(spark, data_dir))
    return df.agg(F.count(F.lit(1)).alias("n_rows"),
                  F.count_if(F.col("speed") > threshold).alias("n_fast")).select(
        "n_rows", "n_fast", (F.col("n_fast") / F.col("n_rows")).alias("share"))


# ---------------------------------------------------------------- distributions

def delay_histogram_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Automatic-width histograms of departure time and both delays, as counts and shares."""
    return dist.auto_width_histogram(flights(spark, data_dir), ["DepTime", "ArrDelay", "DepDelay"])


def flight_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of every continuous column and of speed."""
    df = with_speed(flights(spark, data_dir))
    _, continuous = _split_by_cardinality(df, numeric_features(flights(spark, data_dir)))
    return dist.box_stats(df, continuous + ["speed"])


def delay_joint_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """50 x 50 joint histograms: ArrDelay against DepTime and AirTime against Distance."""
    df = flights(spark, data_dir)
    parts = []
    for x, y in [("DepTime", "ArrDelay"), ("Distance", "AirTime")]:
        parts.append(dist.joint_histogram(df, x, y, 50).select(
            F.lit(x).alias("x_column"), F.lit(y).alias("y_column"), "*"))
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------- approximate answers at scale

def approx_delay_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median, p90 and p99 of arrival delay per carrier by a mergeable quantile sketch.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per carrier and returns observed
    values with rank error at most n / accuracy; 10000 gives 0.01% against the 1% allowed.
    """
    df = flights(spark, data_dir)
    q = F.percentile_approx(F.col("ArrDelay"), [0.5, 0.9, 0.99], accuracy)
    return (df.where(F.col("ArrDelay").isNotNull()).groupBy("Reporting_Airline")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("Reporting_Airline", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_distinct_tails(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Distinct tail numbers per carrier and overall from HyperLogLog sketches.

    One sketch per carrier is built with partial aggregation; the overall row merges the
    carrier sketches, so the table is read once.  lg_k = 14 gives about 0.8% error.
    """
    df = flights(spark, data_dir)
    per = df.groupBy("Reporting_Airline").agg(
        F.hll_sketch_agg(F.col("Tail_Number"), lg_k).alias("sk"), F.count(F.lit(1)).alias("flights"))
    per = per.persist()
    overall = per.agg(F.hll_union_agg("sk").alias("sk"), F.sum("flights").alias("flights")).select(
        F.lit(None).cast("string").alias("Reporting_Airline"), "sk", "flights")
    both = per.unionByName(overall)
    return both.select("Reporting_Airline", F.hll_sketch_estimate("sk").alias("tails"),
                       F.col("flights").cast("bigint").alias("flights"))


# ---------------------------------------------------------------- the analysis table

RENAMES = {"Reporting_Airline": "UniqueCarrier", "Flight_Number_Reporting_Airline": "FlightNum",
           "Tail_Number": "TailNum"}


def analysis_columns(df: DataFrame) -> DataFrame:
    """Rename three columns and add Weekday, clipped/logged delay, decimal hour and speed.

    A row-by-row projection with no shuffle, so the same function serves batch and stream.
    """
    pos, log = clip_log1p(F.col("ArrDelay"))
    return df.withColumnsRenamed(RENAMES).withColumns({
        "Weekday": weekday_name(F.col("DayOfWeek")),
        "ArrDelay_positive": pos,
        "ArrDelay_log": log,
        "DecimalDepTime": hhmm_to_hours(F.col("CRSDepTime")),
        "speed": rate_per_hour(F.col("Distance"), F.col("AirTime")),
    })


def flight_etl(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the analysis table, write it as CSV (header, no index) and as Parquet."""
    out = out_dir or run_dir(spark, "flight_etl")
    table = analysis_columns(flights(spark, data_dir))
    write_parquet(table, f"{out}/parquet")
    write_csv(spark.read.parquet(f"{out}/parquet"), f"{out}/csv")
    return spark.read.parquet(f"{out}/parquet")


def enrich_with_fleet(df: DataFrame, fleet: DataFrame) -> DataFrame:
    """Add carrier and aircraft details from the ``fleet`` inventory to each flight, without changing their number.

    Aircraft details come from the tail number's latest inventory year that is not after the flight.
    carrier_known and tail_known tell whether the inventory has the carrier code and tail number at all.
    Only distinct (tail number, year) pairs meet the inventory's years, so busy aircraft cost no more than others.
    """
    carriers = fleet.where("CARRIER is not null").groupBy(F.col("CARRIER").alias("code")).agg(F.min("CARRIER_NAME").alias("carrier_name"))
    details = ["MANUFACTURE_YEAR", "NUMBER_OF_SEATS", "MANUFACTURER", "MODEL"]
    aircraft = fleet.where("TAIL_NUMBER is not null").groupBy(F.col("TAIL_NUMBER").alias("tail"), F.col("YEAR").alias("snapshot_year")).agg(
        *[F.min(c).alias(c) for c in details], F.collect_set("CARRIER").alias("carriers"))
    flown = df.select(F.col("Tail_Number").alias("tail"), F.col("Year").alias("flown")).distinct()
    latest = flown.join(aircraft, "tail").groupBy("tail", "flown").agg(F.max_by(
        F.struct("snapshot_year", "carriers", *details), F.when(F.col("snapshot_year") <= F.col("flown"), F.col("snapshot_year"))).alias("craft"))
    found = (df.join(carriers, df["Reporting_Airline"] == carriers["code"], "left")
             .join(latest, (df["Tail_Number"] == latest["tail"]) & (df["Year"] == latest["flown"]), "left"))
    return found.select(
        *[df[c] for c in df.columns], F.col("code").isNotNull().alias("carrier_known"), "carrier_name", F.col("tail").isNotNull().alias("tail_known"),
        "craft.snapshot_year", F.array_contains("craft.carriers", F.col("Reporting_Airline")).alias("same_carrier"), *[f"craft.{c}" for c in details])


def flight_fleet_enrichment(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write flights with fleet details, and apart from them those with an unknown carrier or aircraft."""
    out = out_dir or run_dir(spark, "flight_fleet_enrichment")
    fleet = inventory.repair_and_standardise(inventory.inventory(spark, data_dir))
    write_parquet(enrich_with_fleet(one_per_record(flights(spark, data_dir)), fleet), f"{out}/flights")
    table = spark.read.parquet(f"{out}/flights")
    write_parquet(table.where("not carrier_known or not tail_known"), f"{out}/unknown")
    return table.select(ID, "carrier_known", "carrier_name", "snapshot_year", "same_carrier",
                        "MANUFACTURE_YEAR", "NUMBER_OF_SEATS", "MANUFACTURER", "MODEL")


def dedupe_flights(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drop repeated deliveries (one row per load id) and write the clean table."""
    out = out_dir or run_dir(spark, "dedupe_flights")
    write_parquet(one_per_record(flights(spark, data_dir)), out)
    return spark.read.parquet(out)


def sample_rows(df: DataFrame, n: int, id_col: str, salt: str = "sample", seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows, the n smallest by (u(salt, id), id).

    Only rows below a cutoff of u are ranked.  It starts where about 2n rows are expected and
    doubles while fewer than n lie below it, so the ranking doesn't grow with the table.
    """
    drawn = df.withColumn("__u", uniform(salt, id_col, seed))
    share = 2 * n / max(1, df.count())
    while share < 1 and drawn.where(F.col("__u") < share).count() < n:
        share *= 2
    return drawn.where(F.col("__u") < share).orderBy("__u", id_col).limit(n).drop("__u")


def flight_sample(spark: SparkSession, data_dir: str, n: int = 20000) -> DataFrame:
    """Exact seeded sample of n rows without replacement."""
    return sample_rows(flights(spark, data_dir), n, ID)


# ---------------------------------------------------------------- scaling

def standard_scale_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column, mean, std) with the population std over non-null values."""
    aggs = []
    for c in cols:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"{c}__mean"),
                 F.stddev_pop(F.col(c).cast("double")).alias(f"{c}__std")]
    return profile.to_long(df.agg(*aggs), [], cols, ["mean", "std"])


def apply_standard_scale(df: DataFrame, stats: dict[str, tuple[float, float]], keep: list[str]) -> DataFrame:
    """z = (x - mean) / std, with std 0 read as 1; nulls stay null."""
    exprs = []
    for c, (m, s) in stats.items():
        s = s if s else 1.0
        exprs.append(((F.col(c).cast("double") - F.lit(m)) / F.lit(s)).alias(c))
    return df.select(*keep, *exprs)


def invert_standard_scale(df: DataFrame, stats: dict[str, tuple[float, float]], keep: list[str]) -> DataFrame:
    exprs = []
    for c, (m, s) in stats.items():
        s = s if s else 1.0
        exprs.append((F.col(c) * F.lit(s) + F.lit(m)).alias(c))
    return df.select(*keep, *exprs)


def flight_standard_scale(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Z-scores of the numeric columns, one row per load id; the statistics are stored."""
    out = out_dir or run_dir(spark, "flight_standard_scale")
    df = one_per_record(flights(spark, data_dir))
    cols = numeric_features(df)
    stats_df = standard_scale_stats(df, cols)
    write_parquet(stats_df.coalesce(1), f"{out}/stats")
    stats = {r["column"]: (r["mean"], r["std"]) for r in spark.read.parquet(f"{out}/stats").collect()}
    return apply_standard_scale(df, {c: stats[c] for c in cols}, [ID])


# ---------------------------------------------------------------- imputation of elapsed time

TARGET = "ActualElapsedTime"


def held_out(spark: SparkSession, data_dir: str, rate: float = 0.10, seed: int = 42) -> DataFrame:
    """One row per load id with a tenth of observed elapsed times hidden; truth kept beside."""
    from mendtable.operators.impute import hide_at_rate
    df = one_per_record(flights(spark, data_dir))
    return hide_at_rate(df, TARGET, ID, rate, seed)


def _receiver_rows(masked: DataFrame, imputed: DataFrame) -> DataFrame:
    return (masked.where(F.col(TARGET).isNull()).select(ID, "was_hidden", "truth")
            .join(imputed, ID, "left").select(ID, "was_hidden", "truth", "imputed"))


def knn_imputed(masked: DataFrame, features: list[str], k: int = 5, groups: tuple[str, ...] = ()) -> DataFrame:
    from mendtable.operators.neighbors import knn_fill
    receivers = masked.where(F.col(TARGET).isNull())
    donors = masked.where(F.col(TARGET).isNotNull())
    return knn_fill(receivers, donors, ID, features, TARGET, k, groups=groups)


def flight_knn_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean elapsed time of the 5 nearest flights on the 24 unscaled numeric columns."""
    masked = held_out(spark, data_dir).persist()
    return _receiver_rows(masked, knn_imputed(masked, numeric_features(flights(spark, data_dir))))


def flight_knn_block_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean elapsed time of the 5 nearest flights of the same carrier and month, for very large tables."""
    masked = held_out(spark, data_dir).persist()
    features = numeric_features(flights(spark, data_dir))
    return _receiver_rows(masked, knn_imputed(masked, features, groups=("Reporting_Airline", "Month")))


def flight_knn_scaled_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the unscaled fill, but distances on z-scores (statistics taken after hiding)."""
    from mendtable.operators.neighbors import knn_fill
    masked = held_out(spark, data_dir).persist()
    cols = numeric_features(flights(spark, data_dir))
    stats_df = standard_scale_stats(masked, cols)
    stats = {r["column"]: (r["mean"], r["std"]) for r in stats_df.collect()}
    scaled = apply_standard_scale(masked, stats, [ID, F.col(TARGET).alias("__value")])
    receivers = scaled.where(F.col(TARGET).isNull())
    donors = scaled.where(F.col(TARGET).isNotNull())
    fills = knn_fill(receivers, donors, ID, cols, "__value", 5)
    return _receiver_rows(masked, fills)


def mice_imputed(masked: DataFrame, features: list[str], sweeps: int = 5, candidates: int = 5,
                 seed: int = 42) -> DataFrame:
    from mendtable.operators.mice import mice
    done = mice(masked.select(ID, *features), ID, features, datasets=1, sweeps=sweeps,
                candidates=candidates, seed=seed)
    return done.where(F.col(f"__miss_{TARGET}")).select(ID, F.col(TARGET).alias("imputed"))


def flight_mice_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One chained-equations dataset, 5 sweeps, matching from 5 candidates, seed 42."""
    masked = held_out(spark, data_dir).persist()
    return _receiver_rows(masked, mice_imputed(masked, numeric_features(flights(spark, data_dir))))


def flight_imputation_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and correlation on held-out elapsed times for constant, KNN and MICE fills."""
    from mendtable.operators.impute import score_fill
    raw = one_per_record(flights(spark, data_dir))
    masked = held_out(spark, data_dir).persist()
    features = numeric_features(raw)
    # The constant is the median of all observed values taken before hiding, so the
    # constant method sees the held-out values; that is how this benchmark is defined.
    median = raw.agg(F.median(TARGET)).first()[0]
    constant = masked.where(F.col(TARGET).isNull()).select(ID, F.lit(median).alias("imputed"))
    out = None
    for name, filled in (("constant", constant), ("knn", knn_imputed(masked, features)),
                         ("mice", mice_imputed(masked, features))):
        scored = score_fill(_receiver_rows(masked, filled), "truth", "imputed", "was_hidden")
        scored = scored.select(F.lit(name).alias("method"), "*")
        out = scored if out is None else out.unionByName(scored)
    return out


def merge_fill(table: DataFrame, updates: DataFrame, column: str = TARGET, key: str = ID) -> DataFrame:
    """Fill only missing cells of ``column`` from ``updates`` (key, value), flagging them.

    Cells filled by earlier merges keep their flag.  Observed cells are never overwritten and keys absent from the table add nothing, so
    merging the same updates twice changes nothing.  Updates are reduced to one value per
    key first so that repeated keys cannot multiply rows.
    """
    upd = updates.groupBy(key).agg(F.first("value", ignorenulls=True).alias("__v"))
    cols = [c for c in table.columns if c != "imputed"]
    before = F.coalesce("imputed", F.lit(False)) if "imputed" in table.columns else F.lit(False)
    joined = table.join(upd, key, "left")
    filled = F.col(column).isNull() & F.col("__v").isNotNull()
    return joined.select(*[F.when(filled, F.col("__v")).otherwise(F.col(c)).alias(c) if c == column else F.col(c)
                           for c in cols], (filled | before).alias("imputed"))


def write_back_imputed_from(spark: SparkSession, table_dir: str, updates: DataFrame) -> DataFrame:
    """Merge updates into a stored flights table, kept by record id.

    Only the buckets of flights that the updates name are written anew.  They become visible
    together, so a failure half-way leaves the stored table unchanged.
    """
    versioned.upsert(spark, table_dir, updates, merge_fill, ID)
    merged = versioned.read(spark, table_dir)
    return merged.withColumn("imputed", F.coalesce("imputed", F.lit(False)))


# ---------------------------------------------------------------- the same results as SQL (DuckDB dialect)

FAST_FLIGHT_SHARE_SQL = """
SELECT count(*)::BIGINT AS n_rows, count_if(speed > 650)::BIGINT AS n_fast,
       count_if(speed > 650)::DOUBLE / count(*) AS share
FROM (SELECT CASE WHEN Distance IS NULL OR AirTime IS NULL THEN NULL
                  WHEN AirTime = 0 AND Distance = 0 THEN NULL
                  WHEN AirTime = 0 AND Distance > 0 THEN 'inf'::DOUBLE
                  WHEN AirTime = 0 THEN '-inf'::DOUBLE
                  ELSE Distance / AirTime * 60 END AS speed FROM flights)
"""

FLIGHT_COLUMNS = schemas.FLIGHTS.fieldNames()

FLIGHT_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", {i + 1} AS position, count_if({c} IS NULL)::BIGINT AS null_count, "
    f"100.0 * count_if({c} IS NULL) / count(*) AS missing_percent, count({c})::BIGINT AS non_null FROM flights"
    for i, c in enumerate(FLIGHT_COLUMNS))

FLIGHT_SAMPLE_SQL = """
SELECT * EXCLUDE (u) FROM (
  SELECT *, ('0x' || substr(md5('42:sample:' || record_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 AS u
  FROM flights) ORDER BY u, record_id LIMIT 20000
"""
