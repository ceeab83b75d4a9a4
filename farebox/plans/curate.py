"""Curation: raw trips, weather and holidays to cleaned, trimmed and enriched trips.

Each public function of ``(spark, data_dir)`` reads the study's tables from
``data_dir`` (``{table}.parquet``) and returns a lazy DataFrame. Fitted state
(quartiles, moments, vocabularies) is computed by one aggregate per fit; only
those small results reach the driver and are applied as literals, so filters on
scanned columns still push down into the Parquet scan.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import presets
from farebox.functions.earnings import earnings, earnings_per_hour, log1p
from farebox.functions.labels import day_name, service_name
from farebox.functions.time import time_features as calendar_parts
from farebox.operators import filters
from farebox.operators.encode import MAX_CATEGORIES, vocabulary
from farebox.operators.joins import bounded_broadcast
from farebox.operators.enrich import flag_holiday, join_hourly, join_last_known
from farebox.operators import outliers
from farebox.operators.outliers import IqrBounds, apply_bounds, bounds_from, iqr_trim
from farebox.operators.profile import null_counts as null_count_row
from farebox.operators.profile import retention, table_shape as shape_row
from farebox.operators.quantiles import approx_quantiles, exact_quantiles
from farebox.operators.sampling import hash_sample, seeded_sample
from farebox.operators.standardise import apply_zscores, fit_moments, moments_frame
from farebox.schema import CLEAN_COLUMNS, STUDY_COLUMNS, WEATHER_COLUMNS
from farebox.session import job_dir, spread, table_path
from farebox.sources.holidays import holiday_calendar as calendar_of
from farebox.sources.trips import conform, ingest_raw_trips as ingest_trips_at
from farebox.sources.weather import clean_weather

TRIPS, WEATHER, HOLIDAYS = "hvfhv_trips", "weather_hourly", "holidays"

log = logging.getLogger(__name__)


# ---------------------------------------------------------------- readers

def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw trip table as stored (64-bit zone ids)."""
    return spark.read.parquet(table_path(data_dir, TRIPS))


def raw_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly weather table as stored."""
    return spark.read.parquet(table_path(data_dir, WEATHER))


def raw_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stacked yearly holiday lists as stored."""
    return spark.read.parquet(table_path(data_dir, HOLIDAYS))


# ---------------------------------------------------------------- operators

def with_calendar_and_earnings(df: DataFrame) -> DataFrame:
    """Add day_of_week, hour_of_day, month, earnings and earnings_per_hour."""
    parts = calendar_parts("pickup_datetime")
    return df.withColumns(
        {
            "day_of_week": parts["day_of_week"],
            "hour_of_day": parts["hour_of_day"],
            "month": parts["month"],
            "earnings": earnings(F.col("driver_pay"), F.col("tips")),
            "earnings_per_hour": earnings_per_hour(F.col("driver_pay"), F.col("tips"), F.col("trip_time")),
        }
    )


def narrow(typed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Study columns (and those in ``keep``) of typed trips passing the licence, window and zone rules."""
    df = filters.drop_columns(typed, [c for c in presets.UNUSED_COLUMNS if c not in keep])
    return df.where(filters.licence_rule() & filters.window_rule() & filters.zone_rule())


def clean(typed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed trips through every cleaning rule, with calendar parts, earnings and the raw columns in ``keep``."""
    df = narrow(typed, keep).where(filters.plausible_rule())
    return with_calendar_and_earnings(df).select(*CLEAN_COLUMNS, *keep)


def broken_rules() -> Column:
    """The names of all cleaning rules that a raw trip breaks, in the order in which they are applied."""
    rules = [("licence", filters.licence_rule()), ("window", filters.window_rule()), ("zone", filters.zone_rule())]
    rules += [(rule[0], filters.plausible_rule([rule])) for rule in presets.PLAUSIBLE_RULES]
    return F.array_compact(F.array(*(F.when(~F.coalesce(passes, F.lit(False)), name) for name, passes in rules)))


def trimmed(clean_df: DataFrame, exact: bool, persist: bool = True,
            columns: Sequence[str] = presets.TRIM_COLUMNS) -> tuple[DataFrame, list[IqrBounds]]:
    """Sequential interquartile trims of ``clean_df``; returns survivors and the fitted bounds.

    The fits read the cleaned rows once per step; with ``persist`` only the
    trimmed columns are kept (memory, spilling to disk) for the duration of the
    fits and released after. The returned plan applies the bounds as literal
    filters over the source scan.
    """
    cached = spread(clean_df.select(*columns)).persist() if persist else clean_df
    try:
        _, bounds = outliers.iqr_trim_sequential(cached, columns, exact=exact)
    finally:
        if persist:
            cached.unpersist()
    out = clean_df
    for b in bounds:
        out = apply_bounds(out, b)
    return out, bounds


def weather_window(weather: DataFrame) -> DataFrame:
    """Weather rows of the study window, with the NULL precipitation type filled."""
    return clean_weather(filters.filter_time_range(weather, "datetime"))


def weather_feature_rows(weather_rows: DataFrame) -> DataFrame:
    """Standardised feelslike and precip over weather hours, and the preciptype index."""
    moments = fit_moments(weather_rows, ["feelslike", "precip"])
    scaled = apply_zscores(weather_rows, moments)
    vocab = vocabulary(weather_rows, ["preciptype"]).select(
        F.col("value").alias("__type"), F.col("category_index").alias("preciptype_index")
    )
    vocab = bounded_broadcast(vocab, MAX_CATEGORIES)
    out = scaled.join(vocab, scaled["preciptype"] == vocab["__type"], "left").drop("__type")
    return out.select(
        "datetime", "feelslike", "feelslike_standardised", "precip_standardised", "preciptype", "preciptype_index"
    )


def enrich(clean_df: DataFrame, weather_feats: DataFrame, calendar: DataFrame, exact: bool = True,
           persist: bool = True) -> tuple[DataFrame, list[IqrBounds]]:
    """Trimmed trips with standardised distance, pickup-hour weather and the holiday flag.

    Distance moments are fitted after the fourth trim (driver pay), before the
    earnings trims, as the study does; those of the duration likewise. Only the trimmed columns are cached for the fits.
    """
    cached = spread(clean_df.select(*presets.TRIM_COLUMNS)).persist() if persist else clean_df
    try:
        split = presets.TRIMS_BEFORE_SCALING
        first, b1 = outliers.iqr_trim_sequential(cached, presets.TRIM_COLUMNS[:split], exact=exact)
        moments = fit_moments(first, ["trip_miles", "trip_time"])
        _, b2 = outliers.iqr_trim_sequential(first, presets.TRIM_COLUMNS[split:], exact=exact)
    finally:
        if persist:
            cached.unpersist()
    df = clean_df
    for b in b1 + b2:
        df = apply_bounds(df, b)
    df = apply_zscores(df, moments)
    df = join_hourly(df, weather_feats, check_unique=False)
    df = df.withColumn("pickup_date", F.to_date("pickup_datetime"))
    df = flag_holiday(df, calendar)
    return df, b1 + b2


ENRICHED_COLUMNS = [
    "hvfhs_license_num", "PULocationID", "trip_miles", "trip_miles_standardised", "day_of_week", "hour_of_day",
    "month", "earnings", "earnings_per_hour", "feelslike", "feelslike_standardised", "precip_standardised",
    "preciptype", "is_public_holiday",
]


# ---------------------------------------------------------------- queries: ingest and narrow

def ingest_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """All raw trip rows under the declared column types (zone ids narrowed with an overflow check)."""
    return ingest_trips_at(spark, table_path(data_dir, TRIPS))


def typed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw trips under the declared types, the input of every cleaning rule."""
    return ingest_raw_trips(spark, data_dir)


def drop_unused_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw trips without the seventeen unused columns."""
    return filters.drop_columns(raw_trips(spark, data_dir))


def filter_licence(spark: SparkSession, data_dir: str, codes: Sequence[str] = presets.LICENCE_CODES) -> DataFrame:
    """Trips of the listed licence codes, matched exactly."""
    return filters.filter_membership(drop_unused_columns(spark, data_dir), codes)


def filter_pickup_window(spark: SparkSession, data_dir: str, start: str = presets.WINDOW_START,
                         end: str = presets.WINDOW_END) -> DataFrame:
    """Trips picked up in [start, end)."""
    return filters.filter_time_range(drop_unused_columns(spark, data_dir), "pickup_datetime", start, end)


def filter_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips picked up in a mapped zone (1..263), the zone id as int."""
    return filters.drop_columns(conform(filters.filter_id_range(raw_trips(spark, data_dir))))


def filter_plausible_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips passing the strict distance, duration, tip and pay thresholds."""
    return filters.filter_plausible(drop_unused_columns(spark, data_dir))


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of every raw trip's pickup time."""
    parts = calendar_parts("pickup_datetime")
    return raw_trips(spark, data_dir).select(
        "pickup_datetime", *[parts[k].alias(k) for k in ("day_of_week", "hour_of_day", "month", "pickup_hour", "pickup_date")]
    )


def earnings_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-trip earnings and earnings per hour of every raw trip."""
    pay, tips, secs = F.col("driver_pay"), F.col("tips"), F.col("trip_time")
    return raw_trips(spark, data_dir).select(
        "driver_pay", "tips", "trip_time",
        earnings(pay, tips).alias("earnings"),
        earnings_per_hour(pay, tips, secs).alias("earnings_per_hour"),
    )


def clean_trips(spark: SparkSession, data_dir: str, keep: Sequence[str] = ()) -> DataFrame:
    """Typed trips through the licence, window, zone and plausibility rules, with calendar parts and earnings."""
    # the zone rule on the stored id reaches the scan; behind the checked cast it would not
    return clean(conform(raw_trips(spark, data_dir).where(filters.zone_rule())), keep)


def rejected_trips(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every raw trip that cleaning leaves out, as stored, with all the rules it breaks.

    The rows replace the quarantine table at ``output`` and are read back from it. Together with the
    cleaned trips they make up the raw table.
    """
    path = output or job_dir(spark, "rejected-trips")
    marked = raw_trips(spark, data_dir).select(*STUDY_COLUMNS, broken_rules().alias("reasons"))
    marked.where(F.size("reasons") > 0).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- queries: profile

def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column count of the raw trip table."""
    return shape_row(raw_trips(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs per column of the raw weather table."""
    return null_count_row(raw_weather(spark, data_dir))


def column_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of trip distance and duration (cleaned trips) and of feelslike and precip (weather hours)."""
    trips = moments_frame(clean_trips(spark, data_dir), ["trip_miles", "trip_time"]).select(
        F.lit("trips").alias("source"), "*"
    )
    weather = moments_frame(weather_rows(spark, data_dir), ["feelslike", "precip"]).select(
        F.lit("weather").alias("source"), "*"
    )
    return trips.unionByName(weather)


def column_quartiles(spark: SparkSession, data_dir: str, column: str = "trip_miles") -> DataFrame:
    """Approximate quartiles (KLL sketch, well inside 1% rank error) of one cleaned-trip column."""
    q = approx_quantiles(clean_trips(spark, data_dir), column, (0.25, 0.75), presets.QUANTILE_SKETCH_K)
    q1, q3 = q.values
    iqr = None if q1 is None else float(q3) - float(q1)
    return spark.createDataFrame(
        [(None if q1 is None else float(q1), None if q3 is None else float(q3), iqr)], "q1 double, q3 double, iqr double"
    )


def column_quartiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles and interquartile bounds of every trimmed trip measure."""
    df = spread(clean_trips(spark, data_dir).select(*presets.TRIM_COLUMNS)).persist()
    try:
        rows = []
        for c in presets.TRIM_COLUMNS:
            q = exact_quantiles(df, c)
            b = bounds_from(c, q.rows, q.n, q.values[0], q.values[1])
            f = (lambda x: None if x is None else float(x))
            rows.append((c, q.n, f(b.q1), f(b.q3), f(b.iqr), b.multiplier, f(b.lower), f(b.upper)))
    finally:
        df.unpersist()
    return spark.createDataFrame(
        rows,
        "column_name string, n long, q1 double, q3 double, iqr double, multiplier double, lower double, upper double",
    )


def stage_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows after each cumulative cleaning stage and exact trim, with the share of raw rows."""
    typed = typed_trips(spark, data_dir)
    _, bounds = trimmed(clean(typed), exact=True)
    base = with_calendar_and_earnings(filters.drop_columns(typed))
    stages = [
        ("raw", F.lit(True)),
        ("licence", filters.licence_rule()),
        ("window", filters.window_rule()),
        ("zone", filters.zone_rule()),
        ("plausible", filters.plausible_rule()),
    ]
    for b in bounds:
        col = F.col(b.column)
        pred = F.lit(False) if b.lower is None else (col >= F.lit(b.lower)) & (col <= F.lit(b.upper))
        stages.append((b.column, pred))
    return retention(base, stages)


# ---------------------------------------------------------------- queries: trims

def iqr_trim_column(spark: SparkSession, data_dir: str, column: str = "trip_miles") -> DataFrame:
    """Cleaned trips without the interquartile outliers of one column (approximate quartiles)."""
    out, _ = iqr_trim(clean_trips(spark, data_dir), column, exact=False)
    return out


def iqr_trim_sequential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips through the six sequential trims, approximate quartiles (KLL sketch)."""
    out, _ = trimmed(clean_trips(spark, data_dir), exact=False)
    return out


def iqr_trim_sequential_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips through the six sequential trims, exact quartiles (repeatable)."""
    out, _ = trimmed(clean_trips(spark, data_dir), exact=True)
    return out


def curated_trips(spark: SparkSession, data_dir: str, exact: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """The trimmed trips every report summarises, with the raw columns in ``keep``."""
    out, _ = trimmed(clean_trips(spark, data_dir, keep), exact=exact)
    return out


# ---------------------------------------------------------------- queries: weather and holidays

def weather_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather hours of the study window: datetime, feelslike, precip and the filled preciptype."""
    return weather_window(raw_weather(spark, data_dir)).select(*WEATHER_COLUMNS)


def ingest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather hours of the study window, after counting the raw table's missing values per column.

    The counts (one small aggregate) are logged, as the basis for the imputation
    of the precipitation type; the returned rows are :func:`weather_rows`.
    """
    counts = null_count_row(raw_weather(spark, data_dir)).first().asDict()
    log.info("missing values per raw weather column: %s", {k: v for k, v in counts.items() if v})
    return weather_rows(spark, data_dir)


def weather_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Study-window weather with standardised feelslike and precip and the preciptype index."""
    return weather_feature_rows(weather_rows(spark, data_dir))


def weather_hour_check(spark: SparkSession, data_dir: str, start: str = presets.WINDOW_START,
                       end: str = presets.WINDOW_END) -> DataFrame:
    """Hours of the window with no weather row ('missing') or several ('repeated')."""
    weather = raw_weather(spark, data_dir)
    per_hour = (
        filters.filter_time_range(weather, "datetime", start, end)
        .groupBy("datetime")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct(*[F.col(f"`{c}`") for c in weather.columns])).alias("distinct_versions"),
        )
    )
    first = spark.sql(f"SELECT TIMESTAMP_NTZ '{start}' AS s, TIMESTAMP_NTZ '{end}' AS e").first()
    hours = int((first["e"] - first["s"]).total_seconds() // 3600)
    spine = spark.range(hours).select(F.expr(f"timestampadd(HOUR, id, TIMESTAMP_NTZ '{start}')").alias("hour"))
    joined = spine.join(per_hour, spine["hour"] == per_hour["datetime"], "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    return joined.where(rows != 1).select(
        "hour",
        F.when(rows == 0, F.lit("missing")).otherwise(F.lit("repeated")).alias("issue"),
        rows.alias("rows"),
        F.coalesce(F.col("distinct_versions"), F.lit(0)).cast("long").alias("distinct_versions"),
    )


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null public holiday dates of the stacked yearly lists."""
    return calendar_of(raw_holidays(spark, data_dir))


def join_weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips left-joined to the weather of their pickup hour."""
    trips = clean_trips(spark, data_dir).select("pickup_datetime", "PULocationID", "earnings_per_hour")
    joined = join_hourly(trips, weather_rows(spark, data_dir), check_unique=True)
    return joined.select(
        "pickup_datetime", "PULocationID", "earnings_per_hour", "pickup_hour", "datetime", "feelslike", "precip",
        "preciptype",
    )


def weather_as_of(spark: SparkSession, data_dir: str, max_age: int = 3) -> DataFrame:
    """Cleaned trips with the last known weather, at most ``max_age`` hours old, so that gaps in the weather cost no trips."""
    trips = clean_trips(spark, data_dir).select("pickup_datetime", "PULocationID", "earnings_per_hour")
    known = weather_rows(spark, data_dir).dropna(subset=["feelslike", "precip"])
    return join_last_known(trips, known, ["feelslike", "precip", "preciptype"], max_age=max_age)


def flag_public_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips with the public-holiday flag of their pickup date."""
    trips = clean_trips(spark, data_dir).select("pickup_datetime").withColumn(
        "pickup_date", F.to_date("pickup_datetime")
    )
    return flag_holiday(trips, holiday_calendar(spark, data_dir)).select(
        "pickup_datetime", "pickup_date", "is_public_holiday"
    )


def enriched_trips(spark: SparkSession, data_dir: str, exact: bool = True) -> DataFrame:
    """Trimmed trips with standardised distance, weather features and the holiday flag (all columns)."""
    df, _ = enrich(
        clean_trips(spark, data_dir), weather_features(spark, data_dir), holiday_calendar(spark, data_dir), exact=exact
    )
    return df


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated rows before vector encoding (exact trims)."""
    return enriched_trips(spark, data_dir, exact=True).select(*ENRICHED_COLUMNS)


# ---------------------------------------------------------------- queries: standardise and encode

def zscore_column(spark: SparkSession, data_dir: str, column: str = "trip_miles") -> DataFrame:
    """One cleaned-trip column and its z-score."""
    df = clean_trips(spark, data_dir)
    return apply_zscores(df, fit_moments(df, [column])).select(column, f"{column}_standardised")


def zscore_columns(spark: SparkSession, data_dir: str, columns: Sequence[str] = ("trip_miles", "trip_time")) -> DataFrame:
    """Several cleaned-trip columns, each standardised with its own moments."""
    df = clean_trips(spark, data_dir)
    out = apply_zscores(df, fit_moments(df, list(columns)))
    return out.select(*columns, *[f"{c}_standardised" for c in columns])


def encoder_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the trip vocabularies are fitted on: licence, window and zone rules, before plausibility."""
    df = narrow(typed_trips(spark, data_dir))
    parts = calendar_parts("pickup_datetime")
    return df.withColumns({"day_of_week": parts["day_of_week"], "hour_of_day": parts["hour_of_day"]})


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabularies of licence, weekday, hour and pickup zone, indexed by falling frequency."""
    return vocabulary(encoder_rows(spark, data_dir), presets.TRIP_CATEGORIES)


# ---------------------------------------------------------------- queries: look and sample

def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Any ``n`` cleaned trips."""
    return clean_trips(spark, data_dir).limit(n)


def sample_trips(spark: SparkSession, data_dir: str, fraction: float = presets.SAMPLE_FRACTION,
                 seed: int = presets.SAMPLE_SEED) -> DataFrame:
    """Seeded Bernoulli sample of cleaned trips, projected to the chart columns."""
    cols = ["PULocationID", "hvfhs_license_num", "hour_of_day", "day_of_week", "earnings_per_hour"]
    return seeded_sample(clean_trips(spark, data_dir), fraction, seed, cols)


def hash_sample_trips(spark: SparkSession, data_dir: str, fraction: float = presets.SAMPLE_FRACTION,
                      seed: int = presets.SAMPLE_SEED) -> DataFrame:
    """Content-hash sample of cleaned trips, the same under any partitioning."""
    return hash_sample(clean_trips(spark, data_dir), fraction, seed)


def label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service and weekday names of cleaned trips; rows of other licence codes are dropped."""
    df = clean_trips(spark, data_dir)
    return (
        df.select(
            "hvfhs_license_num",
            service_name(F.col("hvfhs_license_num")).alias("service"),
            "day_of_week",
            day_name(F.col("day_of_week")).alias("day_name"),
        ).where(F.col("service").isNotNull())
    )


def log_earnings_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(1 + earnings per hour) of every cleaned trip."""
    return clean_trips(spark, data_dir).select(
        "earnings_per_hour", log1p(F.col("earnings_per_hour")).alias("log_earnings_per_hour")
    )

