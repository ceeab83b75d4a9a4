"""The study's full curated table: enriched trips with one-hot vectors, stored by month.

Analysis and modelling can both start from this table. Every vector column carries the names of
its slots and all its categories in the column's metadata, which Parquet keeps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox import presets
from farebox.operators.models import FeatureSpec
from farebox.operators.outliers import apply_bounds
from farebox.plans.curate import clean_trips, enrich, holiday_calendar, weather_features
from farebox.plans.model import LABEL, feature_spec
from farebox.session import shared_dir, spread_rows
from farebox.sources.curated import write_months

# Each categorical column and the column of its vectors.
VECTORS = {
    "hvfhs_license_num": "license_vec",
    "day_of_week": "day_vec",
    "hour_of_day": "hour_vec",
    "PULocationID": "PULocation_vec",
    "preciptype": "preciptype_vec",
}
COLUMNS = [
    "hvfhs_license_num", "PULocationID", "trip_miles", "license_vec", "day_of_week", "hour_of_day", "month", "day_vec",
    "hour_vec", "PULocation_vec", "trip_miles_standardised", "trip_time_standardised", "earnings_per_hour", "earnings",
    "feelslike", "feelslike_standardised", "precip_standardised", "preciptype_vec", "is_public_holiday",
]


def with_vector(df: DataFrame, column: str, labels: Sequence[str], into: str) -> DataFrame:
    """``df`` with the one-hot vector of ``column``: a slot for each label but the last, null for null.

    ``labels`` is a checked, bounded vocabulary, so the table of its vectors is broadcast.
    """
    slots = len(labels) - 1
    rows = [(v, Vectors.sparse(slots, [i], [1.0]) if i < slots else Vectors.sparse(slots, [], [])) for i, v in enumerate(labels)]
    schema = T.StructType([T.StructField("_label", T.StringType()), T.StructField("_vector", VectorUDT())])
    names = [{"idx": i, "name": f"{column}={v}"} for i, v in enumerate(labels[:-1])]
    about = {"categories": list(labels), "ml_attr": {"attrs": {"binary": names}, "num_attrs": slots}}
    joined = df.join(F.broadcast(df.sparkSession.createDataFrame(rows, schema)), F.col(column).cast("string") == F.col("_label"), "left")
    return joined.withColumn(into, F.col("_vector").alias(into, metadata=about)).drop("_label", "_vector")


def store_features(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Write the table under ``path``, one folder per month; earlier months there are replaced.

    Returns the trips that passed all trims, not yet computed. The table can hold more rows: a trip is
    repeated where the weather of its hour is.
    """
    clean = clean_trips(spark, data_dir)
    trips, bounds = enrich(clean, weather_features(spark, data_dir), holiday_calendar(spark, data_dir))
    for column, labels in feature_spec(spark, data_dir).inputs:
        if labels is not None:
            trips = with_vector(trips, column, labels or ("",), VECTORS[column])
    write_months(trips.select(*COLUMNS), path, presets.CURATED_MONTHS, order_col=None)
    for b in bounds:
        clean = apply_bounds(clean, b)
    return clean


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """The stored table, its vectors as MLlib vectors."""
    return spark.read.parquet(path).select(*COLUMNS)


def stored_frame(table: DataFrame) -> tuple[DataFrame, FeatureSpec]:
    """Features, earnings and month of the stored rows that have every input, and the layout of the features.

    The frame is meant to be persisted, so the size of its partitions is bounded.
    """
    of_vector = {v: k for k, v in VECTORS.items()}
    order = ["license_vec", "trip_miles_standardised", "day_vec", "hour_vec", "PULocation_vec", "feelslike_standardised",
             "precip_standardised", "preciptype_vec", "is_public_holiday"]
    labels = {c: tuple(table.schema[c].metadata["categories"]) for c in of_vector}
    spec = FeatureSpec(tuple((of_vector.get(c, c), labels.get(c)) for c in order))
    used = [c for c in order if c not in labels or len(labels[c]) > 1]  # a single category has no slot
    frame = VectorAssembler(inputCols=used, outputCol="features", handleInvalid="skip").transform(table.dropna(subset=order))
    return spread_rows(frame.select("features", LABEL, "month"), table.count()), spec


def as_list(vector: str) -> Column:
    """A vector column as a list of doubles, null for a trip without the value."""
    return F.when(F.col(vector).isNotNull(), vector_to_array(F.col(vector)))


def features_dir(spark: SparkSession) -> str:
    """Where the table goes unless a caller names another folder."""
    return f"{shared_dir(spark)}/farebox/curated-features"


def curated_feature_table(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The stored table read back, with its vectors as lists of doubles."""
    path = output or features_dir(spark)
    store_features(spark, data_dir, path)
    table = read_features(spark, path)
    return table.withColumns({c: as_list(c) for c in VECTORS.values()})
