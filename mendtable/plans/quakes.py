"""Earthquake feed: duplicates, summaries, normality, correlations, densities, latest revisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mendtable.operators import distributions as dist
from mendtable.operators import profile
from mendtable.operators.joins import shared_join
from mendtable.session import run_dir
from mendtable.sources.tables import read_table
from mendtable.sources import versioned

NUMERIC = ["latitude", "longitude", "depth", "magnitude"]
TEXT = ["quake_id", "magnitude_type", "place", "status"]


def quakes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quakes")


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Every repeat of a full row after its first: a row seen c times yields c - 1 copies.

    Grouping treats nulls as equal; the copies are generated from the count, so a row
    repeated a million times is one group row, then a bounded explode per output row.
    """
    cols = df.columns
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__c")).where(F.col("__c") > 1)
    return counts.select(*cols, F.explode(F.sequence(F.lit(2), F.col("__c"))).alias("__k")).drop("__k")


def quake_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_rows(quakes(spark, data_dir))


def epoch_seconds(ts) -> F.Column:
    """Seconds since 1970-01-01 00:00:00 of a timestamp without time zone (no zone applied)."""
    epoch = F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return F.timestamp_diff("MICROSECOND", epoch, ts) / F.lit(1e6)


def quake_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text columns: count, distinct, top value and its frequency.  Numbers and times
    (as epoch seconds): count, mean, std, min, exact quartiles, max."""
    df = quakes(spark, data_dir)
    numeric = df.select(*[F.col(c) for c in NUMERIC],
                        *[epoch_seconds(F.col(c)).alias(c) for c in ("time", "updated")])
    desc = profile.describe(numeric, NUMERIC + ["time", "updated"])
    text_counts = []
    for c in TEXT:
        top = (df.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("freq"))
               .agg(F.count(F.lit(1)).alias("unique"), F.sum("freq").alias("count"),
                    F.min_by(F.struct("value", "freq"), F.struct(-F.col("freq"), F.col("value"))).alias("top")))
        text_counts.append(top.select(F.lit(c).alias("column"), F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                                      F.nullif("unique", F.lit(0)).alias("unique"), F.col("top.value").alias("top"), F.col("top.freq").alias("freq")))
    text = text_counts[0]
    for t in text_counts[1:]:
        text = text.unionByName(t)
    nulls_d = [F.lit(None).cast("double").alias(k) for k in ("mean", "std", "min", "p25", "p50", "p75", "max")]
    text = text.select("column", "count", "unique", "top", "freq", *nulls_d)
    num = desc.select("column", "count", F.lit(None).cast("bigint").alias("unique"),
                      F.lit(None).cast("string").alias("top"), F.lit(None).cast("bigint").alias("freq"),
                      "mean", "std", "min", "p25", "p50", "p75", "max")
    order = {c: i for i, c in enumerate(df.columns)}
    pos = F.create_map(*[x for k, v in order.items() for x in (F.lit(k), F.lit(v))])
    return text.unionByName(num).withColumn("__o", F.element_at(pos, F.col("column"))).orderBy("__o").drop("__o")


def quake_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.normality(quakes(spark, data_dir), NUMERIC)


def quake_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.correlation_long(quakes(spark, data_dir), NUMERIC)


def quake_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.histogram(quakes(spark, data_dir), {"depth": 10, "magnitude": 20})


def depth_density_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.kernel_density(quakes(spark, data_dir), "magnitude_type", "depth", 100)


def depth_magnitude_joint(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.joint_histogram(quakes(spark, data_dir), "depth", "magnitude", 50, ("depth", "magnitude"))


def latest_per_key(df: DataFrame, key: str = "quake_id", version: str = "updated") -> DataFrame:
    """The row with the greatest version per key (rows sharing both are identical copies).

    ``max_by`` over a struct is a partial aggregate, so a hot key costs one row per task.
    """
    cols = [c for c in df.columns if c != key]
    return (df.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(version)).alias("__r"))
            .select(key, *[F.col(f"__r.{c}").alias(c) for c in cols]))


def merge_latest(current: DataFrame | None, updates: DataFrame, key: str = "quake_id",
                 version: str = "updated") -> DataFrame:
    """Upsert rule: insert new keys; replace a row only by a strictly later version."""
    batch = latest_per_key(updates, key, version)
    if current is None:
        return batch
    return latest_per_key(current.unionByName(batch), key, version)


def quake_latest_revision(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Upsert the feed into a stored catalogue keyed by quake id and return the catalogue."""
    table = table_dir or run_dir(spark, "quake_catalogue")
    versioned.upsert(spark, table, quakes(spark, data_dir),
                     merge_latest, "quake_id")
    return versioned.read(spark, table)


# ---------------------------------------------------------------- aftershocks

EARTH_KM = 6371.0
DAY = 86_400_000_000  # in microseconds


def surface_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance along the surface between two points given in degrees."""
    half = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def link_aftershocks(catalogue: DataFrame, days: int = 30, km: float = 100.0) -> DataFrame:
    """For each quake, the greatest of the larger ones up to ``days`` before it and ``km`` away, and its own aftershocks.

    Of equal magnitudes, the earlier quake counts, then the one with the smaller id.  Quakes meet in cubes of
    space and spans of time.  Cubes know no date line and no poles.  A quake's reach covers two of them in
    each direction, so it is compared with those nearby only.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    placed = catalogue.where("magnitude is not null").select(
        "quake_id", "latitude", "longitude", "magnitude", (epoch_seconds(F.col("time")) * 1e6).cast("long").alias("at"),
        (EARTH_KM * F.cos(lat) * F.cos(lon)).alias("x"), (EARTH_KM * F.cos(lat) * F.sin(lon)).alias("y"), (EARTH_KM * F.sin(lat)).alias("z"))
    main, after = placed, placed
    reach, span = km * 1.001, days * DAY
    for axis in ("x", "y", "z"):
        def cube(place: Column) -> Column:
            return F.floor(place / (2 * reach))
        main = main.withColumn(f"in_{axis}", cube(F.col(axis)))
        after = after.withColumn(f"in_{axis}", F.explode(F.sequence(cube(F.col(axis) - reach), cube(F.col(axis) + reach))))
    main = main.withColumn("span", F.floor(F.col("at") / span)).drop("x", "y", "z")
    after = after.withColumn("span", F.explode(F.sequence(F.floor((F.col("at") - span) / span), F.floor(F.col("at") / span)))).drop("x", "y", "z")
    main = main.withColumnsRenamed({c: f"main_{c}" for c in ("quake_id", "latitude", "longitude", "magnitude", "at")})
    waited = F.col("at") - F.col("main_at")
    near = (shared_join(after, main, ["in_x", "in_y", "in_z", "span"])
            .where((F.col("main_magnitude") > F.col("magnitude")) & (waited > 0) & (waited <= span))
            .withColumn("km", surface_km(F.col("latitude"), F.col("longitude"), F.col("main_latitude"), F.col("main_longitude")))
            .where(F.col("km") <= km))
    first = F.min(F.struct((-F.col("main_magnitude")).alias("m"), "main_at", "main_quake_id", "km", (waited / DAY).alias("days")))
    links = near.groupBy("quake_id").agg(first.alias("f")).select(
        "quake_id", F.col("f.main_quake_id").alias("mainshock_id"), F.col("f.km").alias("distance_km"), F.col("f.days").alias("days_after"))
    counts = links.groupBy(F.col("mainshock_id").alias("quake_id")).agg(F.count(F.lit(1)).alias("aftershocks"))
    return (catalogue.select("quake_id").join(links, "quake_id", "left").join(counts, "quake_id", "left")
            .withColumn("aftershocks", F.coalesce("aftershocks", F.lit(0))))


def quake_declustering(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Link aftershocks to their main shocks, and write the catalogue of independent quakes."""
    out = out_dir or run_dir(spark, "quake_declustering")
    catalogue = quake_latest_revision(spark, data_dir, f"{out}/catalogue")
    link_aftershocks(catalogue).write.parquet(f"{out}/links")
    links = spark.read.parquet(f"{out}/links")
    catalogue.join(links.where("mainshock_id is null"), "quake_id", "left_semi").write.parquet(f"{out}/independent")
    return links
