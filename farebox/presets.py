"""Constants of the for-hire trip earnings study.

Every operator takes its thresholds and column names as parameters; these are
the defaults the end-to-end jobs use, gathered in one place.
"""

from __future__ import annotations

# Licence codes of the two large services: Uber (HV0003) and Lyft (HV0005).
LICENCE_CODES = ["HV0003", "HV0005"]
SERVICE_NAMES = {"HV0003": "Uber", "HV0005": "Lyft"}

# Weekday names for day_of_week numbers 1..7 (Sunday = 1).
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

# Study window of pickups: half-open, wall-clock.
WINDOW_START = "2023-05-01 00:00:00"
WINDOW_END = "2023-12-01 00:00:00"

# Mapped pickup zones, closed range.
ZONE_MIN = 1
ZONE_MAX = 263

# Plausibility thresholds: (column, operator, bound); all strict except tips.
PLAUSIBLE_RULES = [
    ("trip_miles", ">", 0.15),
    ("trip_time", ">", 60),
    ("tips", ">=", 0),
    ("driver_pay", ">", 3),
]

# The seventeen raw trip columns the study does not use.
UNUSED_COLUMNS = [
    "dispatching_base_num",
    "DropOff_datetime",
    "DOLocationID",
    "originating_base_num",
    "request_datetime",
    "on_scene_datetime",
    "base_passenger_fare",
    "tolls",
    "bcf",
    "sales_tax",
    "congestion_surcharge",
    "airport_fee",
    "shared_request_flag",
    "shared_match_flag",
    "access_a_ride_flag",
    "wav_request_flag",
    "wav_match_flag",
]

# Columns trimmed by the sequential interquartile rule, in order.
TRIM_COLUMNS = ["trip_miles", "trip_time", "tips", "driver_pay", "earnings", "earnings_per_hour"]
# The trims after which trip distance and duration are standardised.
TRIMS_BEFORE_SCALING = 4

# Size k of the KLL sketch behind the approximate quartiles: normalised rank error about
# 1.65 / k^0.9, some 0.17% at k = 2048. The study tolerates 1% per step; over six sequential
# trims the per-step errors compound, so the sketch is several times tighter than that.
QUANTILE_SKETCH_K = 2048

# Categorical trip columns encoded as one-hot features.
TRIP_CATEGORIES = ["hvfhs_license_num", "day_of_week", "hour_of_day", "PULocationID"]

# Model months.
TRAIN_MONTHS = (5, 10)
TEST_MONTH = 11
TEST_START = "2023-11-01 00:00:00"
CURATED_MONTHS = [5, 6, 7, 8, 9, 10, 11]

# Regularised model defaults: lasso.
LASSO_REG_PARAM = 1.0
LASSO_ELASTIC_NET = 1.0

# Sampling defaults for the analysis charts.
SAMPLE_FRACTION = 0.05
SAMPLE_SEED = 42

# Number of colour classes of the choropleths.
MAP_CLASSES = 6
