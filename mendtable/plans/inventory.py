"""Fleet inventory: diagnose gaps, repair, standardise, transform and model.

The repair and standardising steps are DataFrame -> DataFrame functions chained in a
fixed order by ``repair_and_standardise``; medians are taken on raw model spellings
because imputation runs before the model names are cleaned.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mendtable.functions import text
from mendtable.functions.rowhash import uniform
from mendtable.operators import distributions as dist
from mendtable.operators import features as feat
from mendtable.operators import models
from mendtable.operators import profile
from mendtable.operators.sampling import flag_lowest
from mendtable.session import run_dir
from mendtable.sources import schemas
from mendtable.sources.tables import read_table, write_parquet

SEATS, CAPACITY = "NUMBER_OF_SEATS", "CAPACITY_IN_POUNDS"
REQUIRED = ["CARRIER", "CARRIER_NAME", "UNIQUE_CARRIER", "MANUFACTURE_YEAR", SEATS, CAPACITY,
            "AIRLINE_ID", "OPERATING_STATUS"]

# The airline whose real two-letter code is "NA", which CSV readers tend to turn into null.
NA_CARRIER_NAME = "Nor-Am Airways"
NA_CODE = "NA"

# Manufacturer spellings, canonical name first, then the spellings that map to it.
MANUFACTURER_ALIASES = {
    "AVIONDA": ["THEAVIONDACO", "AVIONDACO", "AVIONDACOMPANY", "AVIONDA CO."],
    "BRISTAR": ["BRISTARINDUSTRIES", "BRISTAR INDUSTRIE", "BRISTARCOMPANY"],
    "CORVANE": ["CORVANEAIRCRAFT", "CORVANE-AIRCRAFT", "CORVAN"],
    "DELMAR AERO": ["DELMARAERO", "DELMAR-AERO", "DELMARAEROSPACE", "DELMAR"],
    "ESKEL": ["ESKEL AIRCRAFT", "ESKELSCANIA"],
    "FARLOW": ["FARLOWAEROSPACE"],
    "GANTRY": ["GANTRYAIRCRAFT"],
}

# Passenger-configuration tokens removed from model names, applied in this order.
MODEL_SUFFIX_TOKENS = ["-PSGR", "PSGR", "-PAX", "PAX", "-PASSENGER", "PASSENGER", "PASSENGERONLY",
                       "ALLPAX", "-ALLPAX", "ALLPASSENGER"]
# 7x7 series whose "B-" / "B" prefix is dropped, in this order.
MODEL_SERIES = ["737", "757", "767", "777", "747", "717", "727", "787"]


def inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "aircraft_inventory")


# ---------------------------------------------------------------- repair steps

def repair_carrier_code(df: DataFrame) -> DataFrame:
    """Set CARRIER and UNIQUE_CARRIER to NA where the name is the NA airline and CARRIER is null.

    Both columns are set in one projection, so both use the mask taken before either change.
    """
    mask = F.coalesce((F.col("CARRIER_NAME") == NA_CARRIER_NAME) & F.col("CARRIER").isNull(), F.lit(False))
    return df.withColumns({"CARRIER": F.when(mask, NA_CODE).otherwise(F.col("CARRIER")),
                           "UNIQUE_CARRIER": F.when(mask, NA_CODE).otherwise(F.col("UNIQUE_CARRIER"))})


def fill_manufacture_year(df: DataFrame) -> DataFrame:
    """Fill a null year from the same tail's other rows when they agree on one year.

    A partial aggregate per tail joined back: a tail with many rows costs no more than one
    with few, and the per-tail table is one row per aircraft.
    """
    years = (df.where(F.col("MANUFACTURE_YEAR").isNotNull()).groupBy("TAIL_NUMBER")
             .agg(F.min("MANUFACTURE_YEAR").alias("__lo"), F.max("MANUFACTURE_YEAR").alias("__hi"))
             .where(F.col("__lo") == F.col("__hi"))
             .select("TAIL_NUMBER", F.col("__lo").alias("__year")))
    cols = df.columns
    return (df.join(years, "TAIL_NUMBER", "left")
            .withColumn("MANUFACTURE_YEAR", F.coalesce("MANUFACTURE_YEAR", "__year"))
            .select(*cols))


def group_medians(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Exact median per non-null key and column: (key, <column> medians...)."""
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(*[F.median(F.col(c).cast("double")).alias(f"__med_{c}") for c in columns]))


def fill_group_median(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Null cells take their group's median; null keys and all-null groups stay null."""
    cols = df.columns
    med = group_medians(df, key, columns)
    out = df.join(med, key, "left")
    out = out.withColumns({c: F.coalesce(F.col(c), F.col(f"__med_{c}")) for c in columns})
    return out.select(*cols)


def fill_seats_and_capacity(df: DataFrame) -> DataFrame:
    return fill_group_median(df, "MODEL", [SEATS, CAPACITY])


def clean_status_codes(df: DataFrame) -> DataFrame:
    """Upper-case and strip both status codes; an empty operating status becomes null."""
    return df.withColumns({
        "AIRCRAFT_STATUS": text.upper_strip(F.col("AIRCRAFT_STATUS")),
        "OPERATING_STATUS": text.upper_strip(F.col("OPERATING_STATUS"), blank_as_null=True)})


def standardise_manufacturer(df: DataFrame) -> DataFrame:
    return df.withColumn("MANUFACTURER", text.canonicalize(F.col("MANUFACTURER"), MANUFACTURER_ALIASES))


def standardise_model_expr(c) -> F.Column:
    out = text.remove_tokens(text.strip_upper(c), MODEL_SUFFIX_TOKENS)
    return text.strip(text.rewrite_series_prefix(out, MODEL_SERIES))


def standardise_model(df: DataFrame) -> DataFrame:
    return df.withColumn("MODEL", standardise_model_expr(F.col("MODEL")))


def repair_and_standardise(df: DataFrame) -> DataFrame:
    """The six steps in their required order."""
    return (df.transform(repair_carrier_code).transform(fill_manufacture_year)
            .transform(fill_seats_and_capacity).transform(clean_status_codes)
            .transform(standardise_manufacturer).transform(standardise_model))


def complete_rows(df: DataFrame) -> DataFrame:
    return df.na.drop("any", subset=REQUIRED)


def clean_inventory(df: DataFrame, report: dict | None = None) -> DataFrame:
    """Repair, standardise, drop incomplete rows, add Box-Cox columns and SIZE.

    The kept rows are persisted because three fits (two lambdas, the quartiles) and the
    final projection all read them.
    """
    kept = complete_rows(repair_and_standardise(df)).persist()
    lambdas = {c: feat.fit_boxcox(kept, c)["lambda"] for c in (SEATS, CAPACITY)}
    edges = feat.quartile_edges(kept, SEATS)
    out = kept.withColumns({
        f"{SEATS}_BOXCOX": feat.boxcox_expr(F.col(SEATS).cast("double") + 1.0, lambdas[SEATS]),
        f"{CAPACITY}_BOXCOX": feat.boxcox_expr(F.col(CAPACITY).cast("double") + 1.0, lambdas[CAPACITY]),
        "SIZE": feat.size_class(F.col(SEATS), edges)})
    if report is not None:
        report.update({"lambdas": lambdas, "seat_quartiles": list(edges)})
    return out


def inventory_cleaning_from(spark: SparkSession, raw: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Clean a raw inventory table, write it, and write the run report beside it."""
    out = out_dir or run_dir(spark, "inventory_cleaning")
    report: dict = {}
    repaired = repair_and_standardise(raw)
    counts = repaired.agg(F.count(F.lit(1)).alias("before"),
                          F.count_if(F.coalesce(*[F.when(F.col(c).isNull(), F.lit(False)) for c in REQUIRED],
                                                F.lit(True))).alias("after")).first()
    cleaned = clean_inventory(raw, report)
    write_parquet(cleaned, f"{out}/table")
    report.update({"rows_before": counts["before"], "rows_after": counts["after"]})
    spark.createDataFrame([(json.dumps(report),)], "report string").coalesce(1).write.mode(
        "overwrite").text(f"{out}/report")
    return spark.read.parquet(f"{out}/table")


def inventory_cleaning(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the stored inventory table (the zipped-CSV route reads archives first)."""
    return inventory_cleaning_from(spark, inventory(spark, data_dir), out_dir)


# ---------------------------------------------------------------- single steps as jobs

def carrier_code_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair_carrier_code(inventory(spark, data_dir))


def manufacture_year_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_manufacture_year(inventory(spark, data_dir))


def seat_capacity_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_seats_and_capacity(inventory(spark, data_dir))


def status_code_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_status_codes(inventory(spark, data_dir))


def manufacturer_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardise_manufacturer(inventory(spark, data_dir))


def model_standardise(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardise_model(inventory(spark, data_dir))


# ---------------------------------------------------------------- diagnosis

def inventory_table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and, per column, position, name, Spark type name and non-null count."""
    df = inventory(spark, data_dir)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    tmap = F.create_map(*[x for k, v in types.items() for x in (F.lit(k), F.lit(v))])
    return profile.null_profile(df).select(
        F.col("position").cast("int").alias("position"), "column",
        F.element_at(tmap, F.col("column")).alias("type"), "non_null", "rows")


def inventory_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns with gaps only: null count, percent, rank by count (ties by position)."""
    prof = profile.null_profile(inventory(spark, data_dir)).where(F.col("null_count") > 0)
    return prof.select("column", "null_count",
                       (F.lit(100.0) * F.col("null_count") / F.col("rows")).alias("missing_percent"),
                       F.row_number().over(Window.orderBy(F.desc("null_count"), "position")).alias("rank"))


NULL_PAIRS = [("CARRIER_NAME", "AIRLINE_ID"), ("CARRIER_NAME", "UNIQUE_CARRIER"),
              ("CARRIER", "UNIQUE_CARRIER"), (SEATS, CAPACITY)]


def null_cooccurrence(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Per column pair: both null, only the first, only the second, neither — one aggregate."""
    aggs = []
    for i, (a, b) in enumerate(pairs):
        na, nb = F.col(a).isNull(), F.col(b).isNull()
        aggs += [F.count_if(na & nb).alias(f"p{i}__both_null"), F.count_if(na & ~nb).alias(f"p{i}__only_first"),
                 F.count_if(~na & nb).alias(f"p{i}__only_second"), F.count_if(~na & ~nb).alias(f"p{i}__neither")]
    wide = df.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("first"), F.lit(b).alias("second"),
                 *[F.col(f"p{i}__{k}").alias(k) for k in ("both_null", "only_first", "only_second", "neither")])
        for i, (a, b) in enumerate(pairs)])))


def carrier_null_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_cooccurrence(inventory(spark, data_dir), NULL_PAIRS)


def seat_null_rate_by_type(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Percent missing seats and capacity per aircraft type, top 20 by rate per column."""
    df = inventory(spark, data_dir).where(F.col("AIRCRAFT_TYPE").isNotNull())
    g = df.groupBy("AIRCRAFT_TYPE").agg(F.count(F.lit(1)).alias("rows"),
                                        *[F.count_if(F.col(c).isNull()).alias(f"{c}__null") for c in (SEATS, CAPACITY)])
    long = g.select("AIRCRAFT_TYPE", "rows", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), (F.lit(100.0) * F.col(f"{c}__null") / F.col("rows")).alias("missing_percent"))
        for c in (SEATS, CAPACITY)])))
    w = Window.partitionBy("column").orderBy(F.desc("missing_percent"), "AIRCRAFT_TYPE")
    return (long.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("column", "AIRCRAFT_TYPE", "rows", "missing_percent", "rank"))


def missing_seat_types(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Commonest types among rows missing seats, missing capacity, and overall; top 10 each."""
    df = inventory(spark, data_dir).where(F.col("AIRCRAFT_TYPE").isNotNull())
    g = df.groupBy("AIRCRAFT_TYPE").agg(
        F.count_if(F.col(SEATS).isNull()).alias("s"), F.count_if(F.col(CAPACITY).isNull()).alias("c"),
        F.count(F.lit(1)).alias("a"))
    long = g.select("AIRCRAFT_TYPE", F.inline(F.array(
        F.struct(F.lit(f"{SEATS} missing").alias("subset"), F.col("s").alias("rows")),
        F.struct(F.lit(f"{CAPACITY} missing").alias("subset"), F.col("c").alias("rows")),
        F.struct(F.lit("all").alias("subset"), F.col("a").alias("rows"))))).where(F.col("rows") > 0)
    w = Window.partitionBy("subset").orderBy(F.desc("rows"), "AIRCRAFT_TYPE")
    return (long.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("subset", "AIRCRAFT_TYPE", "rows", "rank"))


def models_without_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw model spellings with no observed seats (or capacity) anywhere."""
    df = inventory(spark, data_dir).where(F.col("MODEL").isNotNull())
    g = df.groupBy("MODEL").agg(F.count(F.lit(1)).alias("rows"),
                                *[F.count(F.col(c)).alias(f"{c}__n") for c in (SEATS, CAPACITY)])
    return g.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col("MODEL").alias("MODEL"), F.col("rows").alias("rows"),
                 (F.col(f"{c}__n") == 0).alias("empty")) for c in (SEATS, CAPACITY)]))).where(
        "empty").select("column", "MODEL", "rows")


def median_seats_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median seats and capacity per raw model spelling, where observed."""
    df = inventory(spark, data_dir).where(F.col("MODEL").isNotNull())
    g = df.groupBy("MODEL").agg(*[x for c in (SEATS, CAPACITY) for x in (
        F.count(F.col(c)).alias(f"{c}__n"), F.median(F.col(c)).alias(f"{c}__median"))])
    return (g.select("MODEL", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"{c}__n").alias("n"), F.col(f"{c}__median").alias("median"))
        for c in (SEATS, CAPACITY)]))).where(F.col("n") > 0))


def manufacturer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each manufacturer value as stored ('raw') and after aliases ('clean')."""
    df = inventory(spark, data_dir).where(F.col("MANUFACTURER").isNotNull())
    clean = text.canonicalize(F.col("MANUFACTURER"), MANUFACTURER_ALIASES)
    long = df.select(F.inline(F.array(F.struct(F.lit("raw").alias("stage"), F.col("MANUFACTURER").alias("value")),
                                      F.struct(F.lit("clean").alias("stage"), clean.alias("value")))))
    g = long.groupBy("stage", "value").agg(F.count(F.lit(1)).alias("n"))
    return g.withColumn("rank", F.row_number().over(Window.partitionBy("stage").orderBy(F.desc("n"), "value")))


def model_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct model and manufacturer spellings before and after standardising."""
    df = inventory(spark, data_dir)
    wide = df.agg(F.count_distinct("MODEL").alias("m_raw"),
                  F.count_distinct(standardise_model_expr(F.col("MODEL"))).alias("m_clean"),
                  F.count_distinct("MANUFACTURER").alias("f_raw"),
                  F.count_distinct(text.canonicalize(F.col("MANUFACTURER"), MANUFACTURER_ALIASES)).alias("f_clean"))
    return wide.select(F.inline(F.array(
        F.struct(F.lit("MODEL").alias("column"), F.lit("raw").alias("stage"), F.col("m_raw").alias("distinct")),
        F.struct(F.lit("MODEL").alias("column"), F.lit("clean").alias("stage"), F.col("m_clean").alias("distinct")),
        F.struct(F.lit("MANUFACTURER").alias("column"), F.lit("raw").alias("stage"), F.col("f_raw").alias("distinct")),
        F.struct(F.lit("MANUFACTURER").alias("column"), F.lit("clean").alias("stage"),
                 F.col("f_clean").alias("distinct")))))


def tail_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (tail, manufacture year, model, snapshot year) for tails missing a year somewhere."""
    df = inventory(spark, data_dir)
    tails = df.where(F.col("MANUFACTURE_YEAR").isNull()).select("TAIL_NUMBER").distinct()
    return (df.join(tails, "TAIL_NUMBER", "left_semi")
            .select("TAIL_NUMBER", "MANUFACTURE_YEAR", "MODEL", "YEAR").distinct())


def inventory_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after dropping rows incomplete in the eight required columns."""
    df = repair_and_standardise(inventory(spark, data_dir))
    complete = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(False)) for c in REQUIRED], F.lit(True))
    return df.agg(F.count(F.lit(1)).alias("rows_before"), F.count_if(complete).alias("rows_after")).select(
        "rows_before", "rows_after", (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"),
        (F.lit(100.0) * F.col("rows_after") / F.col("rows_before")).alias("percent_kept"))


# ---------------------------------------------------------------- distributions

def seat_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    d = profile.describe(inventory(spark, data_dir), [SEATS, CAPACITY])
    return d.select("column", F.col("count").alias("n"), "min", F.col("p25").alias("q25"),
                    F.col("p50").alias("median"), F.col("p75").alias("q75"), "max")


def seat_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.skewness_table(inventory(spark, data_dir), ["YEAR", "MANUFACTURE_YEAR", SEATS, CAPACITY])


def kept_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete_rows(repair_and_standardise(inventory(spark, data_dir)))


def boxcox_lambdas(spark: SparkSession, data_dir: str) -> DataFrame:
    """ML Box-Cox lambda of value + 1 for seats and capacity, with skewness before and after."""
    kept = kept_rows(spark, data_dir).persist()
    rows = []
    for c in (SEATS, CAPACITY):
        fit = feat.fit_boxcox(kept, c)
        lam = fit["lambda"]
        x = F.col(c).cast("double")
        t = feat.boxcox_expr(x + 1.0, lam)
        r = kept.agg(F.min(x).alias("mn"), feat.skew_of(kept, x).alias("sb"), feat.skew_of(kept, t).alias("sa")).first()
        rows.append((c, fit["n"], r["mn"], lam, r["sb"], r["sa"]))
    kept.unpersist()
    return spark.createDataFrame(rows, "column string, n bigint, min_value double, lambda double, "
                                       "skew_before double, skew_after double")


def size_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """SMALL/MEDIUM/LARGE/XLARGE by exact seat quartiles, right-closed, with row counts."""
    kept = kept_rows(spark, data_dir).persist()
    edges = feat.quartile_edges(kept, SEATS)
    counts = kept.groupBy(feat.size_class(F.col(SEATS), edges).alias("size")).agg(F.count(F.lit(1)).alias("rows"))
    lowers = [-1.0, *edges]
    uppers = [*edges, float("inf")]
    labels = spark.createDataFrame([(lab, i + 1, lowers[i], uppers[i]) for i, lab in enumerate(feat.SIZE_LABELS)],
                                   "size string, ordinal int, lower double, upper double")
    return labels.join(counts, "size", "left").select(
        "size", "ordinal", "lower", "upper", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def shares_within(df: DataFrame, group: list[str], value: str, count_name: str = "rows") -> DataFrame:
    """Count per (group..., value) and its share of the group's total (non-null values)."""
    g = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias(count_name))
    return g.withColumn("share", F.col(count_name) / F.sum(count_name).over(Window.partitionBy(*group)))


def size_status_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each status value within each size class of the cleaned inventory."""
    cleaned = inventory_cleaning(spark, data_dir).where(F.col("SIZE").isNotNull())
    long = cleaned.select(F.col("SIZE").alias("size"), F.inline(F.array(
        F.struct(F.lit("OPERATING_STATUS").alias("status_column"), F.col("OPERATING_STATUS").alias("value")),
        F.struct(F.lit("AIRCRAFT_STATUS").alias("status_column"), F.col("AIRCRAFT_STATUS").alias("value")))))
    return shares_within(long, ["status_column", "size"], "value").select(
        "status_column", "size", "value", "rows", "share")


def inventory_size_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status shares with one column per size class; null where a status never occurs in a class."""
    return size_status_shares(spark, data_dir).groupBy("status_column", "value").pivot("size", list(feat.SIZE_LABELS)).agg(F.first("share"))


def size_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """After filling seats with the raw-model median, the type mix in each seat quartile."""
    filled = fill_group_median(inventory(spark, data_dir), "MODEL", [SEATS]).persist()
    edges = feat.quartile_edges(filled, SEATS)
    sized = filled.withColumn("size", feat.size_class(F.col(SEATS), edges)).where(F.col("size").isNotNull())
    return shares_within(sized, ["size"], "AIRCRAFT_TYPE").select("size", "AIRCRAFT_TYPE", "rows", "share")


def seat_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """50-bin histograms of seats and capacity, raw and Box-Cox, in the cleaned inventory."""
    cleaned = inventory_cleaning(spark, data_dir)
    cols = [SEATS, CAPACITY, f"{SEATS}_BOXCOX", f"{CAPACITY}_BOXCOX"]
    return dist.histogram(cleaned, {c: 50 for c in cols}, with_share=False)


# ---------------------------------------------------------------- models

def split_train_test(df: DataFrame, test_share: float = 0.2) -> DataFrame:
    """Add ``split``: the ceil(0.2 n) rows smallest by u('split', tail|year), ties by tail, year."""
    import math
    n = df.count()
    u = uniform("split", F.concat_ws("|", F.col("TAIL_NUMBER"), F.col("YEAR").cast("string")))
    flagged = flag_lowest(df, u, ["TAIL_NUMBER", "YEAR"], math.ceil(test_share * n), flag="__test")
    return flagged.withColumn("split", F.when(F.col("__test"), "test").otherwise("train")).drop("__test")


def inventory_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear (minimum-norm least squares) and 100-tree forest models of capacity and seats."""
    cleaned = inventory_cleaning(spark, data_dir)
    data = split_train_test(cleaned).select("MANUFACTURE_YEAR", SEATS, CAPACITY, "MANUFACTURER", "split").persist()
    train = data.where(F.col("split") == "train")
    outs = []
    for target, other in ((CAPACITY, SEATS), (SEATS, CAPACITY)):
        numeric = ["MANUFACTURE_YEAR", other]
        lin = models.fit_least_squares(train, numeric, target, "MANUFACTURER")
        pred = data.withColumn("prediction", models.predict_least_squares(lin))
        outs.append(models.rmse_by(pred, ["split"], target, "prediction").select(
            F.lit("linear").alias("model"), F.lit(target).alias("target"), "split", "n", "rmse"))
        forest = models.fit_forest(train, numeric, target, "MANUFACTURER")
        fpred = forest.transform(data)
        outs.append(models.rmse_by(fpred, ["split"], target, "prediction").select(
            F.lit("forest").alias("model"), F.lit(target).alias("target"), "split", "n", "rmse"))
    result = outs[0]
    for o in outs[1:]:
        result = result.unionByName(o)
    return result


# ---------------------------------------------------------------- the same results as SQL (DuckDB dialect)

INVENTORY_COLUMNS = schemas.INVENTORY.fieldNames()


def _select_with(replacements: dict[str, str]) -> str:
    return ", ".join(f"{replacements[c]} AS {c}" if c in replacements else c for c in INVENTORY_COLUMNS)


_NA_MASK = "(CARRIER_NAME = 'Nor-Am Airways' AND CARRIER IS NULL)"
CARRIER_CODE_REPAIR_SQL = "SELECT " + _select_with({
    "CARRIER": f"CASE WHEN {_NA_MASK} THEN 'NA' ELSE CARRIER END",
    "UNIQUE_CARRIER": f"CASE WHEN {_NA_MASK} THEN 'NA' ELSE UNIQUE_CARRIER END"}) + " FROM aircraft_inventory"

MANUFACTURE_YEAR_FILL_SQL = "SELECT " + _select_with({
    "MANUFACTURE_YEAR": "COALESCE(MANUFACTURE_YEAR, CASE WHEN min(MANUFACTURE_YEAR) OVER w = max(MANUFACTURE_YEAR) OVER w "
                        "THEN min(MANUFACTURE_YEAR) OVER w END)"}) + \
    " FROM aircraft_inventory WINDOW w AS (PARTITION BY TAIL_NUMBER)"

SEAT_CAPACITY_FILL_SQL = "SELECT " + _select_with({
    c: f"CASE WHEN MODEL IS NULL THEN {c} ELSE COALESCE({c}, median({c}) OVER (PARTITION BY MODEL)) END"
    for c in (SEATS, CAPACITY)}) + " FROM aircraft_inventory"

SEAT_QUANTILES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count({c})::BIGINT AS n, min({c}) AS min, quantile_cont({c}, 0.25) AS q25, "
    f"quantile_cont({c}, 0.5) AS median, quantile_cont({c}, 0.75) AS q75, max({c}) AS max FROM aircraft_inventory"
    for c in (SEATS, CAPACITY))

MEDIAN_SEATS_BY_MODEL_SQL = "\nUNION ALL\n".join(
    f"SELECT MODEL, '{c}' AS \"column\", count({c})::BIGINT AS n, median({c}) AS median FROM aircraft_inventory "
    f"WHERE MODEL IS NOT NULL GROUP BY MODEL HAVING count({c}) > 0" for c in (SEATS, CAPACITY))

MODELS_WITHOUT_SEATS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", MODEL, count(*)::BIGINT AS rows FROM aircraft_inventory "
    f"WHERE MODEL IS NOT NULL GROUP BY MODEL HAVING count({c}) = 0" for c in (SEATS, CAPACITY))

CARRIER_NULL_COOCCURRENCE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS first, '{b}' AS second, count_if({a} IS NULL AND {b} IS NULL)::BIGINT AS both_null, "
    f"count_if({a} IS NULL AND {b} IS NOT NULL)::BIGINT AS only_first, "
    f"count_if({a} IS NOT NULL AND {b} IS NULL)::BIGINT AS only_second, "
    f"count_if({a} IS NOT NULL AND {b} IS NOT NULL)::BIGINT AS neither FROM aircraft_inventory"
    for a, b in NULL_PAIRS)

TAIL_YEAR_COVERAGE_SQL = """
SELECT DISTINCT TAIL_NUMBER, MANUFACTURE_YEAR, MODEL, YEAR FROM aircraft_inventory
WHERE TAIL_NUMBER IN (SELECT TAIL_NUMBER FROM aircraft_inventory WHERE MANUFACTURE_YEAR IS NULL)
"""
