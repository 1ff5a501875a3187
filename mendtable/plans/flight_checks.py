"""On-time records before and after they enter the analysis: a quality gate and a forecast of delays."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mendtable.functions.numeric import hhmm_to_hours, rate_per_hour
from mendtable.plans import inventory
from mendtable.plans.flights import ID, flights, one_per_record
from mendtable.session import run_dir
from mendtable.sources.tables import write_parquet

CAUSES = ["CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay"]
FLOWN = ["DepTime", "ArrTime", "ActualElapsedTime", "AirTime", "ArrDelay", "DepDelay", "TaxiIn", "TaxiOut"]


def fault_tests() -> dict[str, Column]:
    """The condition of each fault that a flight record shows by itself.  Comparisons with a null are no fault."""
    date = F.try_to_timestamp(F.format_string("%04d-%02d-%02d", "Year", "Month", "DayofMonth"), F.lit("yyyy-MM-dd"))

    def some(test: str, columns: list[str]) -> Column:
        return F.expr(" or ".join(f"{c} is {test}" for c in columns))

    parts = F.col("TaxiOut") + F.col("AirTime") + F.col("TaxiIn")
    explained = sum((F.coalesce(c, F.lit(0.0)) for c in CAUSES), F.lit(0.0))
    return {
        "cancelled": (F.col("Cancelled") == 1) & (some("not null", ["ArrTime", "AirTime", "ArrDelay"]) | F.col("CancellationCode").isNull()),
        "cause": (F.col("ArrDelay") >= 15) & (F.abs(F.col("ArrDelay") - explained) >= 1),
        "date": date.isNull() | (F.weekday(date) + 1 != F.col("DayOfWeek")),
        "elapsed": F.abs(F.col("ActualElapsedTime") - parts) >= 1,
        "missing": (F.col("Cancelled") == 0) & (F.col("Diverted") == 0) & some("null", FLOWN),
        "speed": rate_per_hour(F.col("Distance"), F.col("AirTime")) > 650,
    }


def with_faults(df: DataFrame, fleet: DataFrame) -> DataFrame:
    """``df`` with the sorted names of each flight's faults; 'carrier' if ``fleet`` lacks its carrier code."""
    codes = fleet.where("CARRIER is not null").select(F.col("CARRIER").alias("__code")).distinct()
    tests = fault_tests() | {"carrier": F.col("Reporting_Airline").isNotNull() & F.col("__code").isNull()}
    found = F.array_sort(F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in tests.items()])))
    return df.join(codes, F.col("Reporting_Airline") == F.col("__code"), "left").withColumn("faults", found).drop("__code")


def flight_quality_gate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write faultless flights to one table, the others with their faults to another, and the flights per fault to a third."""
    out = out_dir or run_dir(spark, "flight_quality_gate")
    fleet = inventory.repair_carrier_code(inventory.inventory(spark, data_dir))
    checked = with_faults(one_per_record(flights(spark, data_dir)), fleet).withColumn("faulty", F.size("faults") > 0)
    # One pass writes both tables, as two folders.
    checked.write.partitionBy("faulty").parquet(f"{out}/checked")
    faulty = spark.read.parquet(f"{out}/checked").where(F.col("faulty").cast("boolean")).drop("faulty")
    write_parquet(faulty.select(F.explode("faults").alias("fault")).groupBy("fault").agg(F.count(F.lit(1)).alias("flights")), f"{out}/report")
    return faulty.select(ID, "faults")


# ---------------------------------------------------------------- arrival delays

KNOWN_AT_TAKE_OFF = ["DepDelay", "TaxiOut", "CRSElapsedTime", "Distance", "scheduled_hour"]


def fit_arrival_delay(train: DataFrame) -> PipelineModel:
    """A linear model of ArrDelay on what is known at take-off.  Gaps take means of ``train``; unseen carriers are a class of their own."""
    held = train.agg(*[F.count(c).alias(c) for c in KNOWN_AT_TAKE_OFF]).first()
    numbers = [c for c in KNOWN_AT_TAKE_OFF if held[c]]
    if not numbers:
        raise ValueError("no flights to learn from")
    filled = [f"{c}_filled" for c in numbers]
    return Pipeline(stages=[
        Imputer(inputCols=numbers, outputCols=filled),
        StringIndexer(inputCol="Reporting_Airline", outputCol="carrier", handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=["carrier"], outputCols=["carrier_class"]),
        VectorAssembler(inputCols=[*filled, "carrier_class"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="ArrDelay", predictionCol="forecast", regParam=1e-6, solver="normal"),
    ]).fit(train)


def arrival_delay_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecast the arrival delays of November and December from the months before.

    Writes the fitted model, the forecasts, and the RMSE of the forecast and of the departure delay as forecast.
    """
    out = out_dir or run_dir(spark, "arrival_delay_forecast")
    table = one_per_record(flights(spark, data_dir)).select(
        ID, "Month", "Reporting_Airline", "DepDelay", "TaxiOut", "Distance", "ArrDelay",
        F.col("CRSElapsedTime").cast("double").alias("CRSElapsedTime"), hhmm_to_hours(F.col("CRSDepTime")).alias("scheduled_hour"))
    fit_arrival_delay(table.where("Month <= 10 and ArrDelay is not null")).write().save(f"{out}/model")
    model = PipelineModel.load(f"{out}/model")
    coming = model.transform(table.where("Month > 10 and TaxiOut is not null"))
    write_parquet(coming.select(ID, F.col("ArrDelay").alias("truth"), F.col("DepDelay").alias("baseline"), "forecast"), f"{out}/forecasts")
    forecasts = spark.read.parquet(f"{out}/forecasts")
    errors = [F.sqrt(F.avg(F.pow(F.col(c) - F.col("truth"), 2))).alias(f"{c}_rmse") for c in ("forecast", "baseline")]
    write_parquet(forecasts.where("truth is not null and baseline is not null").agg(*errors), f"{out}/rmse")
    return forecasts
