"""Declared schemas of the raw and cleaned trip tables."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_TRIPS = T.StructType(
    [
        T.StructField("hvfhs_license_num", T.StringType()),
        T.StructField("dispatching_base_num", T.StringType()),
        T.StructField("originating_base_num", T.StringType()),
        T.StructField("request_datetime", T.TimestampNTZType()),
        T.StructField("on_scene_datetime", T.TimestampNTZType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("trip_miles", T.DoubleType()),
        T.StructField("trip_time", T.LongType()),
        T.StructField("base_passenger_fare", T.DoubleType()),
        T.StructField("tolls", T.DoubleType()),
        T.StructField("bcf", T.DoubleType()),
        T.StructField("sales_tax", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("airport_fee", T.DoubleType()),
        T.StructField("tips", T.DoubleType()),
        T.StructField("driver_pay", T.DoubleType()),
        T.StructField("shared_request_flag", T.StringType()),
        T.StructField("shared_match_flag", T.StringType()),
        T.StructField("access_a_ride_flag", T.StringType()),
        T.StructField("wav_request_flag", T.StringType()),
        T.StructField("wav_match_flag", T.StringType()),
    ]
)

# The seven raw columns the study reads.
STUDY_COLUMNS = [
    "hvfhs_license_num",
    "pickup_datetime",
    "PULocationID",
    "trip_miles",
    "trip_time",
    "tips",
    "driver_pay",
]

CLEAN_TRIPS = T.StructType(
    [
        T.StructField("hvfhs_license_num", T.StringType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("trip_miles", T.DoubleType()),
        T.StructField("trip_time", T.LongType()),
        T.StructField("tips", T.DoubleType()),
        T.StructField("driver_pay", T.DoubleType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("hour_of_day", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("earnings", T.DoubleType()),
        T.StructField("earnings_per_hour", T.DoubleType()),
    ]
)
CLEAN_COLUMNS = CLEAN_TRIPS.fieldNames()

WEATHER_COLUMNS = ["datetime", "feelslike", "precip", "preciptype"]

ZONE_LOOKUP = T.StructType(
    [
        T.StructField("LocationID", T.IntegerType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

MULTIPOLYGON = T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))


def mismatches(stored: T.StructType, declared: T.StructType) -> list[tuple[str, str, str]]:
    """Columns whose stored type differs from the declared one, or that are absent.

    Returns (column, stored type or 'missing', declared type) triples, in declared order.
    """
    have = {f.name: f.dataType for f in stored.fields}
    out = []
    for f in declared.fields:
        got = have.get(f.name)
        if got is None:
            out.append((f.name, "missing", f.dataType.simpleString()))
        elif got != f.dataType:
            out.append((f.name, got.simpleString(), f.dataType.simpleString()))
    return out
