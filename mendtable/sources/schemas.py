"""Declared schemas of the input tables, so no job depends on type inference."""

from pyspark.sql import types as T

_TYPES = {"bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(), "string": T.StringType(),
          "timestamp_ntz": T.TimestampNTZType(), "array<float>": T.ArrayType(T.FloatType())}


def _schema(spec: str) -> T.StructType:
    """Build a schema from 'name type, ...' without needing a running session."""
    fields = []
    for part in spec.split(", "):
        name, type_name = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name.strip()], True))
    return T.StructType(fields)

FLIGHTS = _schema(
    "record_id bigint, Year int, Month int, DayofMonth int, DayOfWeek int, DepTime double, "
    "CRSDepTime int, ArrTime double, CRSArrTime int, Reporting_Airline string, "
    "Flight_Number_Reporting_Airline int, Tail_Number string, ActualElapsedTime double, "
    "CRSElapsedTime double, AirTime double, ArrDelay double, DepDelay double, Origin string, "
    "Dest string, Distance double, TaxiIn double, TaxiOut double, Cancelled double, "
    "CancellationCode string, Diverted double, CarrierDelay double, WeatherDelay double, "
    "NASDelay double, SecurityDelay double, LateAircraftDelay double")

INVENTORY = _schema(
    "YEAR int, CARRIER string, CARRIER_NAME string, UNIQUE_CARRIER string, "
    "UNIQUE_CARRIER_NAME string, AIRLINE_ID bigint, MANUFACTURE_YEAR double, "
    "SERIAL_NUMBER string, TAIL_NUMBER string, AIRCRAFT_STATUS string, OPERATING_STATUS string, "
    "NUMBER_OF_SEATS double, CAPACITY_IN_POUNDS double, MANUFACTURER string, "
    "AIRCRAFT_TYPE string, MODEL string")

CATALOG = _schema(
    "item_id string, title string, description string, category string, brand string, "
    "price double, tags string")

INTERACTIONS = _schema(
    "user_id string, item_id string, ts timestamp_ntz, event_type string, session_id string, "
    "device string, dwell_seconds bigint, price_at_event double, category_at_event string")

TAXI_TRIPS = _schema(
    "trip_id bigint, pickup timestamp_ntz, dropoff timestamp_ntz, passengers bigint, "
    "distance double, fare double, tip double, tolls double, total double, color string, "
    "payment string, pickup_zone string, dropoff_zone string, pickup_borough string, "
    "dropoff_borough string")

CROP_SAMPLES = _schema("sample_id bigint, record string")

PASSENGERS = _schema(
    "passenger_id bigint, survived int, pclass int, sex string, age double, sibsp bigint, "
    "parch bigint, fare double, embarked string, deck string")

QUAKES = _schema(
    "quake_id string, time timestamp_ntz, latitude double, longitude double, depth double, "
    "magnitude double, magnitude_type string, place string, status string, updated timestamp_ntz")

EMBEDDINGS = _schema("vec_id bigint, embedding array<float>, label int")

TEXT_ENCODERS = _schema("encoder_id bigint, model string, tokenizer string")

BY_NAME = {
    "flights": FLIGHTS, "aircraft_inventory": INVENTORY, "catalog": CATALOG,
    "interactions": INTERACTIONS, "taxi_trips": TAXI_TRIPS, "crop_samples": CROP_SAMPLES,
    "passengers": PASSENGERS, "quakes": QUAKES, "embeddings": EMBEDDINGS, "text_encoders": TEXT_ENCODERS,
}
