"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each constant computes, over the tables registered as views under their own
names, the same rows as the Spark job of the same name; the test suite runs
both and compares. Jobs with approximate quartiles, samples, vectors or
geometry have no entry here and are tested against brute-force Python instead.
"""

from __future__ import annotations


def _round2(x: str) -> str:
    """Half-up rounding to cents of a double's shortest decimal text, as Spark's round does."""
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE)"


_STUDY = "hvfhs_license_num, pickup_datetime, PULocationID, trip_miles, trip_time, tips, driver_pay"
_WINDOW = "pickup_datetime >= TIMESTAMP '2023-05-01 00:00:00' AND pickup_datetime < TIMESTAMP '2023-12-01 00:00:00'"
_PLAUSIBLE = "trip_miles > 0.15 AND trip_time > 60 AND tips >= 0 AND driver_pay > 3"
_EPH = "CASE WHEN trip_time = 0 THEN NULL ELSE (driver_pay + tips) / (CAST(trip_time AS DOUBLE) / 3600.0) END"

_CLEAN_CTE = f"""clean AS (
  SELECT hvfhs_license_num, pickup_datetime, CAST(PULocationID AS INTEGER) AS PULocationID,
         trip_miles, trip_time, tips, driver_pay,
         CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS day_of_week,
         CAST(hour(pickup_datetime) AS INTEGER) AS hour_of_day,
         CAST(month(pickup_datetime) AS INTEGER) AS month,
         {_round2('driver_pay + tips')} AS earnings,
         {_round2(_EPH)} AS earnings_per_hour
  FROM hvfhv_trips
  WHERE hvfhs_license_num IN ('HV0003', 'HV0005') AND {_WINDOW}
    AND PULocationID BETWEEN 1 AND 263 AND {_PLAUSIBLE}
)"""

_TRIMS = ["trip_miles", "trip_time", "tips", "driver_pay", "earnings", "earnings_per_hour"]


def _trim_ctes(source: str = "clean", steps: list[str] = _TRIMS, prefix: str = "t") -> str:
    """CTEs {prefix}1..{prefix}k: each step's exact widened interquartile trim of the previous one."""
    parts, prev = [], source
    for i, c in enumerate(steps, start=1):
        parts.append(f"""{prefix}b{i} AS (
  SELECT count(*) AS n_all, quantile_disc({c}, 0.25) AS q1, quantile_disc({c}, 0.75) AS q3 FROM {prev}
), {prefix}k{i} AS (
  SELECT greatest(q1 - (sqrt(ln(n_all)) - 0.5) * (q3 - q1), 0) AS lo, q3 + (sqrt(ln(n_all)) - 0.5) * (q3 - q1) AS hi
  FROM {prefix}b{i}
), {prefix}{i} AS (
  SELECT {prev}.* FROM {prev}, {prefix}k{i} WHERE {c} >= lo AND {c} <= hi
)""")
        prev = f"{prefix}{i}"
    return ",\n".join(parts)


_CURATED_CTE = f"{_CLEAN_CTE},\n{_trim_ctes()},\ncurated AS (SELECT * FROM t6)"

_CLEAN_COLUMNS = (
    "hvfhs_license_num, pickup_datetime, PULocationID, trip_miles, trip_time, tips, driver_pay, "
    "day_of_week, hour_of_day, month, earnings, earnings_per_hour"
)

_WEATHER_CTE = """weather AS (
  SELECT datetime, feelslike, precip, coalesce(preciptype, 'None') AS preciptype
  FROM weather_hourly
  WHERE datetime >= TIMESTAMP '2023-05-01 00:00:00' AND datetime < TIMESTAMP '2023-12-01 00:00:00'
)"""

_WEATHER_FEATURES_CTE = f"""{_WEATHER_CTE},
wm AS (
  SELECT avg(feelslike) AS mf, stddev_samp(feelslike) AS sf, avg(precip) AS mp, stddev_samp(precip) AS sp FROM weather
), wtypes AS (
  SELECT preciptype AS t, CAST(row_number() OVER (ORDER BY count(*) DESC, preciptype) - 1 AS INTEGER) AS idx
  FROM weather GROUP BY preciptype
), weather_features AS (
  SELECT datetime, feelslike,
         CASE WHEN sf = 0 THEN NULL ELSE (feelslike - mf) / sf END AS feelslike_standardised,
         CASE WHEN sp = 0 THEN NULL ELSE (precip - mp) / sp END AS precip_standardised,
         preciptype, idx AS preciptype_index
  FROM weather, wm LEFT JOIN wtypes ON preciptype = wtypes.t
)"""

_CALENDAR_CTE = "calendar AS (SELECT DISTINCT Date AS holiday_date FROM holidays WHERE Date IS NOT NULL)"

_ENRICHED_CTE = f"""{_CLEAN_CTE},
{_trim_ctes()},
miles AS (SELECT avg(trip_miles) AS m, stddev_samp(trip_miles) AS s FROM t4),
{_WEATHER_FEATURES_CTE},
{_CALENDAR_CTE},
enriched AS (
  SELECT t6.hvfhs_license_num, t6.PULocationID, t6.trip_miles,
         CASE WHEN miles.s = 0 THEN NULL ELSE (t6.trip_miles - miles.m) / miles.s END AS trip_miles_standardised,
         t6.day_of_week, t6.hour_of_day, t6.month, t6.earnings, t6.earnings_per_hour,
         wf.feelslike, wf.feelslike_standardised, wf.precip_standardised, wf.preciptype,
         CAST(CASE WHEN CAST(t6.pickup_datetime AS DATE) IN (SELECT holiday_date FROM calendar) THEN 1 ELSE 0 END AS INTEGER)
           AS is_public_holiday
  FROM t6 CROSS JOIN miles
  LEFT JOIN weather_features wf ON date_trunc('hour', t6.pickup_datetime) = wf.datetime
)"""

INGEST_RAW_TRIPS = """
SELECT hvfhs_license_num, dispatching_base_num, originating_base_num, request_datetime, on_scene_datetime,
       pickup_datetime, dropoff_datetime, CAST(PULocationID AS INTEGER) AS PULocationID,
       CAST(DOLocationID AS INTEGER) AS DOLocationID, trip_miles, trip_time, base_passenger_fare, tolls, bcf,
       sales_tax, congestion_surcharge, airport_fee, tips, driver_pay, shared_request_flag, shared_match_flag,
       access_a_ride_flag, wav_request_flag, wav_match_flag
FROM hvfhv_trips
"""

DROP_UNUSED_COLUMNS = f"SELECT {_STUDY} FROM hvfhv_trips"
FILTER_LICENCE = f"SELECT {_STUDY} FROM hvfhv_trips WHERE hvfhs_license_num IN ('HV0003', 'HV0005')"
FILTER_PICKUP_WINDOW = f"SELECT {_STUDY} FROM hvfhv_trips WHERE {_WINDOW}"
FILTER_PICKUP_ZONE = """
SELECT hvfhs_license_num, pickup_datetime, CAST(PULocationID AS INTEGER) AS PULocationID, trip_miles, trip_time,
       tips, driver_pay
FROM hvfhv_trips WHERE PULocationID BETWEEN 1 AND 263
"""
FILTER_PLAUSIBLE_TRIPS = f"SELECT {_STUDY} FROM hvfhv_trips WHERE {_PLAUSIBLE}"

TIME_FEATURES = """
SELECT pickup_datetime,
       CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS day_of_week,
       CAST(hour(pickup_datetime) AS INTEGER) AS hour_of_day,
       CAST(month(pickup_datetime) AS INTEGER) AS month,
       date_trunc('hour', pickup_datetime) AS pickup_hour,
       CAST(pickup_datetime AS DATE) AS pickup_date
FROM hvfhv_trips
"""

EARNINGS_COLUMNS = f"""
SELECT driver_pay, tips, trip_time, {_round2('driver_pay + tips')} AS earnings, {_round2(_EPH)} AS earnings_per_hour
FROM hvfhv_trips
"""

CLEAN_TRIPS = f"WITH {_CLEAN_CTE} SELECT * FROM clean"

TABLE_SHAPE = """
SELECT count(*) AS rows,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'hvfhv_trips') AS INTEGER) AS columns
FROM hvfhv_trips
"""

_WEATHER_COLUMNS = [
    "name", "datetime", "temp", "feelslike", "dew", "humidity", "precip", "precipprob", "preciptype", "snow",
    "snowdepth", "windgust", "windspeed", "winddir", "sealevelpressure", "cloudcover", "visibility",
    "solarradiation", "uvindex", "severerisk", "conditions", "icon", "stations",
]
NULL_COUNTS = "SELECT " + ", ".join(
    f"CAST(sum(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS {c}_count" for c in _WEATHER_COLUMNS
) + " FROM weather_hourly"

STAGE_RETENTION = f"""
WITH base AS (
  SELECT *, CAST(PULocationID AS INTEGER) AS zone FROM hvfhv_trips
), s AS (
  SELECT 1 AS stage_no, 'raw' AS stage, (SELECT count(*) FROM base) AS rows
  UNION ALL SELECT 2, 'licence', (SELECT count(*) FROM base WHERE hvfhs_license_num IN ('HV0003', 'HV0005'))
  UNION ALL SELECT 3, 'window', (SELECT count(*) FROM base WHERE hvfhs_license_num IN ('HV0003', 'HV0005') AND {_WINDOW})
  UNION ALL SELECT 4, 'zone', (SELECT count(*) FROM base WHERE hvfhs_license_num IN ('HV0003', 'HV0005') AND {_WINDOW}
                               AND zone BETWEEN 1 AND 263)
), trimmed AS (
  WITH {_CLEAN_CTE}, {_trim_ctes()}
  SELECT 5 AS stage_no, 'plausible' AS stage, (SELECT count(*) FROM clean) AS rows
  UNION ALL SELECT 6, 'trip_miles', (SELECT count(*) FROM t1)
  UNION ALL SELECT 7, 'trip_time', (SELECT count(*) FROM t2)
  UNION ALL SELECT 8, 'tips', (SELECT count(*) FROM t3)
  UNION ALL SELECT 9, 'driver_pay', (SELECT count(*) FROM t4)
  UNION ALL SELECT 10, 'earnings', (SELECT count(*) FROM t5)
  UNION ALL SELECT 11, 'earnings_per_hour', (SELECT count(*) FROM t6)
), allstages AS (SELECT * FROM s UNION ALL SELECT * FROM trimmed)
SELECT CAST(stage_no AS INTEGER) AS stage_no, stage, CAST(rows AS BIGINT) AS rows,
       CASE WHEN (SELECT count(*) FROM hvfhv_trips) = 0 THEN NULL
            ELSE rows / CAST((SELECT count(*) FROM hvfhv_trips) AS DOUBLE) END AS share
FROM allstages
"""

COLUMN_QUARTILES_EXACT = f"WITH {_CLEAN_CTE}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, n, q1, q3, q3 - q1 AS iqr, sqrt(ln(n_all)) - 0.5 AS multiplier,
       greatest(q1 - (sqrt(ln(n_all)) - 0.5) * (q3 - q1), 0) AS lower, q3 + (sqrt(ln(n_all)) - 0.5) * (q3 - q1) AS upper
FROM (SELECT count({c}) AS n, count(*) AS n_all, CAST(quantile_disc({c}, 0.25) AS DOUBLE) AS q1,
             CAST(quantile_disc({c}, 0.75) AS DOUBLE) AS q3 FROM clean)"""
    for c in _TRIMS
)

COLUMN_MOMENTS = f"""
WITH {_CLEAN_CTE}, {_WEATHER_CTE}
SELECT 'trips' AS source, 'trip_miles' AS column_name, count(trip_miles) AS n, avg(trip_miles) AS mean,
       stddev_samp(trip_miles) AS sd FROM clean
UNION ALL SELECT 'trips', 'trip_time', count(trip_time), avg(trip_time), stddev_samp(trip_time) FROM clean
UNION ALL SELECT 'weather', 'feelslike', count(feelslike), avg(feelslike), stddev_samp(feelslike) FROM weather
UNION ALL SELECT 'weather', 'precip', count(precip), avg(precip), stddev_samp(precip) FROM weather
"""

ZSCORE_COLUMN = f"""
WITH {_CLEAN_CTE}, m AS (SELECT avg(trip_miles) AS mean, stddev_samp(trip_miles) AS sd FROM clean)
SELECT trip_miles, CASE WHEN sd = 0 THEN NULL ELSE (trip_miles - mean) / sd END AS trip_miles_standardised
FROM clean, m
"""

ZSCORE_COLUMNS = f"""
WITH {_CLEAN_CTE}, m AS (
  SELECT avg(trip_miles) AS mm, stddev_samp(trip_miles) AS sm, avg(trip_time) AS mt, stddev_samp(trip_time) AS st
  FROM clean
)
SELECT trip_miles, trip_time,
       CASE WHEN sm = 0 THEN NULL ELSE (trip_miles - mm) / sm END AS trip_miles_standardised,
       CASE WHEN st = 0 THEN NULL ELSE (trip_time - mt) / st END AS trip_time_standardised
FROM clean, m
"""

IQR_TRIM_SEQUENTIAL_EXACT = f"WITH {_CURATED_CTE} SELECT {_CLEAN_COLUMNS} FROM curated"

INGEST_WEATHER = f"WITH {_WEATHER_CTE} SELECT * FROM weather"

WEATHER_FEATURES = f"WITH {_WEATHER_FEATURES_CTE} SELECT * FROM weather_features"

WEATHER_HOUR_CHECK = """
WITH hours AS (
  SELECT generate_series AS hour
  FROM generate_series(TIMESTAMP '2023-05-01 00:00:00', TIMESTAMP '2023-11-30 23:00:00', INTERVAL 1 HOUR)
), w AS (
  SELECT * FROM weather_hourly
  WHERE datetime >= TIMESTAMP '2023-05-01 00:00:00' AND datetime < TIMESTAMP '2023-12-01 00:00:00'
), per_hour AS (
  SELECT datetime, count(*) AS rows FROM w GROUP BY datetime
), versions AS (
  SELECT datetime, count(*) AS distinct_versions FROM (SELECT DISTINCT * FROM w) GROUP BY datetime
)
SELECT hour,
       CASE WHEN coalesce(p.rows, 0) = 0 THEN 'missing' ELSE 'repeated' END AS issue,
       CAST(coalesce(p.rows, 0) AS BIGINT) AS rows,
       CAST(coalesce(v.distinct_versions, 0) AS BIGINT) AS distinct_versions
FROM hours LEFT JOIN per_hour p ON hours.hour = p.datetime LEFT JOIN versions v ON hours.hour = v.datetime
WHERE coalesce(p.rows, 0) <> 1
"""

HOLIDAY_CALENDAR = f"WITH {_CALENDAR_CTE} SELECT * FROM calendar"

JOIN_WEATHER_HOURLY = f"""
WITH {_CLEAN_CTE}, {_WEATHER_CTE}
SELECT c.pickup_datetime, c.PULocationID, c.earnings_per_hour, date_trunc('hour', c.pickup_datetime) AS pickup_hour,
       w.datetime, w.feelslike, w.precip, w.preciptype
FROM clean c LEFT JOIN weather w ON date_trunc('hour', c.pickup_datetime) = w.datetime
"""

FLAG_PUBLIC_HOLIDAYS = f"""
WITH {_CLEAN_CTE}, {_CALENDAR_CTE}
SELECT pickup_datetime, CAST(pickup_datetime AS DATE) AS pickup_date,
       CAST(CASE WHEN CAST(pickup_datetime AS DATE) IN (SELECT holiday_date FROM calendar) THEN 1 ELSE 0 END AS INTEGER)
         AS is_public_holiday
FROM clean
"""

ENRICH_TRIPS = f"WITH {_ENRICHED_CTE} SELECT * FROM enriched"

CATEGORY_INDEX = f"""
WITH narrow AS (
  SELECT hvfhs_license_num, CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS day_of_week,
         CAST(hour(pickup_datetime) AS INTEGER) AS hour_of_day, CAST(PULocationID AS INTEGER) AS PULocationID
  FROM hvfhv_trips
  WHERE hvfhs_license_num IN ('HV0003', 'HV0005') AND {_WINDOW} AND PULocationID BETWEEN 1 AND 263
), pairs AS (
  SELECT 'hvfhs_license_num' AS column_name, hvfhs_license_num AS value FROM narrow
  UNION ALL SELECT 'day_of_week', CAST(day_of_week AS VARCHAR) FROM narrow
  UNION ALL SELECT 'hour_of_day', CAST(hour_of_day AS VARCHAR) FROM narrow
  UNION ALL SELECT 'PULocationID', CAST(PULocationID AS VARCHAR) FROM narrow
), counts AS (
  SELECT column_name, value, count(*) AS frequency FROM pairs WHERE value IS NOT NULL GROUP BY column_name, value
)
SELECT column_name, value, frequency,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value) - 1 AS INTEGER) AS category_index
FROM counts
"""

HASH_SAMPLE_TRIPS = f"""
WITH {_CLEAN_CTE}
SELECT * FROM clean
WHERE CAST(('0x' || substr(md5('42:' || strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S') || '|' ||
        CAST(PULocationID AS VARCHAR) || '|' || CAST(trip_miles AS VARCHAR) || '|' || CAST(trip_time AS VARCHAR) || '|' ||
        CAST(tips AS VARCHAR) || '|' || CAST(driver_pay AS VARCHAR)), 1, 8)) AS UBIGINT) < 0.05 * 4294967296
"""

LABEL_CODES = f"""
WITH {_CLEAN_CTE}
SELECT hvfhs_license_num, CASE hvfhs_license_num WHEN 'HV0003' THEN 'Uber' WHEN 'HV0005' THEN 'Lyft' END AS service,
       day_of_week,
       ['Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday'][day_of_week] AS day_name
FROM clean WHERE hvfhs_license_num IN ('HV0003', 'HV0005')
"""

LOG_EARNINGS_PER_HOUR = f"""
WITH {_CLEAN_CTE}
SELECT earnings_per_hour, CASE WHEN earnings_per_hour > -1 THEN ln(1 + earnings_per_hour) END AS log_earnings_per_hour
FROM clean
"""

WRITE_CURATED_MONTHS = f"WITH {_CLEAN_CTE} SELECT * FROM clean WHERE month BETWEEN 5 AND 11"

_ZONE_EARNINGS_SELECT = """
SELECT PULocationID, avg(earnings_per_hour) AS avg_earnings_per_hour,
       ln(1 + avg(earnings_per_hour)) AS log_avg_earnings_per_hour, count(*) AS trips
FROM curated GROUP BY PULocationID
"""

ZONE_EARNINGS = f"WITH {_CURATED_CTE} {_ZONE_EARNINGS_SELECT}"

ZONE_DEMAND = f"WITH {_CURATED_CTE} SELECT PULocationID, count(*) AS trip_count FROM curated GROUP BY PULocationID"

HOURLY_PROFILE = f"""
WITH {_CURATED_CTE}
SELECT hour_of_day, day_of_week, avg(earnings_per_hour) AS avg_earnings_per_hour, count(*) AS trips
FROM curated GROUP BY hour_of_day, day_of_week
"""

HOURLY_PIVOT = f"""
WITH {_CURATED_CTE}, p AS (
  SELECT hour_of_day, day_of_week, avg(earnings_per_hour) AS a FROM curated GROUP BY hour_of_day, day_of_week
)
SELECT hour_of_day, {", ".join(f"max(CASE WHEN day_of_week = {d} THEN a END) AS day_{d}" for d in range(1, 8))}
FROM p GROUP BY hour_of_day
"""

SERVICE_BOXPLOT = f"""
WITH {_CURATED_CTE}, x AS (
  SELECT CASE hvfhs_license_num WHEN 'HV0003' THEN 'Uber' WHEN 'HV0005' THEN 'Lyft' END AS service,
         CASE WHEN earnings_per_hour > -1 THEN ln(1 + earnings_per_hour) END AS x
  FROM curated WHERE hvfhs_license_num IN ('HV0003', 'HV0005')
), box AS (
  SELECT service, count(x) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
         quantile_cont(x, 0.75) AS q3
  FROM x GROUP BY service
)
SELECT b.service, b.n, b.q1, b.median, b.q3, b.q3 - b.q1 AS iqr,
       min(CASE WHEN x.x >= b.q1 - 1.5 * (b.q3 - b.q1) AND x.x <= b.q3 + 1.5 * (b.q3 - b.q1) THEN x.x END) AS whisker_low,
       max(CASE WHEN x.x >= b.q1 - 1.5 * (b.q3 - b.q1) AND x.x <= b.q3 + 1.5 * (b.q3 - b.q1) THEN x.x END) AS whisker_high,
       CAST(count(CASE WHEN x.x < b.q1 - 1.5 * (b.q3 - b.q1) OR x.x > b.q3 + 1.5 * (b.q3 - b.q1) THEN 1 END) AS BIGINT)
         AS outliers
FROM box b JOIN x ON b.service = x.service
GROUP BY b.service, b.n, b.q1, b.median, b.q3
"""

ZONE_CLASSES = f"""
WITH {_CURATED_CTE}, z AS ({_ZONE_EARNINGS_SELECT}), r AS (
  SELECT min(log_avg_earnings_per_hour) AS lo, max(log_avg_earnings_per_hour) AS hi FROM z
)
SELECT PULocationID, log_avg_earnings_per_hour AS value,
       CAST(CASE WHEN log_avg_earnings_per_hour IS NULL THEN NULL WHEN hi = lo THEN 1
                 ELSE least(6, floor((log_avg_earnings_per_hour - lo) / ((hi - lo) / 6)) + 1) END AS INTEGER) AS class_no
FROM z, r
"""

ZONE_MONTH_EARNINGS = f"""
WITH {_CURATED_CTE}
SELECT PULocationID, month, count(*) AS trips, avg(earnings_per_hour) AS avg_earnings_per_hour
FROM curated GROUP BY PULocationID, month
"""

SERVICE_HOUR_EARNINGS = f"""
WITH {_CURATED_CTE}
SELECT CASE hvfhs_license_num WHEN 'HV0003' THEN 'Uber' WHEN 'HV0005' THEN 'Lyft' END AS service, hour_of_day,
       count(*) AS trips, avg(earnings_per_hour) AS avg_earnings_per_hour
FROM curated WHERE hvfhs_license_num IN ('HV0003', 'HV0005') GROUP BY 1, 2
"""

EARNINGS_BY_WEATHER = f"""
WITH {_ENRICHED_CTE}
SELECT preciptype, is_public_holiday, count(*) AS trips, avg(earnings_per_hour) AS avg_earnings_per_hour
FROM enriched GROUP BY preciptype, is_public_holiday
"""

WEATHER_COVERAGE_BY_MONTH = f"""
WITH {_ENRICHED_CTE}
SELECT month, count(*) AS trips,
       count(*) FILTER (WHERE preciptype IS NULL) AS without_weather,
       count(*) FILTER (WHERE trip_miles_standardised IS NULL OR feelslike_standardised IS NULL
                        OR precip_standardised IS NULL OR preciptype IS NULL OR is_public_holiday IS NULL) AS dropped,
       count(*) FILTER (WHERE trip_miles_standardised IS NULL OR feelslike_standardised IS NULL
                        OR precip_standardised IS NULL OR preciptype IS NULL OR is_public_holiday IS NULL)
         / CAST(count(*) AS DOUBLE) AS share_dropped
FROM enriched GROUP BY month
"""

SERVICE_ZONE_EARNINGS = f"""
WITH {_CURATED_CTE}
SELECT z.service_zone,
       CASE c.hvfhs_license_num WHEN 'HV0003' THEN 'Uber' WHEN 'HV0005' THEN 'Lyft' END AS service,
       count(*) AS trips, avg(c.earnings_per_hour) AS avg_earnings_per_hour
FROM curated c LEFT JOIN taxi_zones z ON c.PULocationID = z.LocationID
WHERE c.hvfhs_license_num IN ('HV0003', 'HV0005')
GROUP BY 1, 2
"""

ZONE_HOUR_DEMAND = f"""
WITH {_CURATED_CTE}
SELECT PULocationID, date_trunc('hour', pickup_datetime) AS pickup_hour, count(*) AS trips
FROM curated GROUP BY 1, 2
"""

TIP_SHARE_BY_ZONE = f"""
WITH {_CURATED_CTE}
SELECT PULocationID, CASE hvfhs_license_num WHEN 'HV0003' THEN 'Uber' WHEN 'HV0005' THEN 'Lyft' END AS service,
       count(*) AS trips, avg(CASE WHEN tips > 0 THEN 1.0 ELSE 0.0 END) AS tipped_share, avg(tips) AS avg_tip
FROM curated WHERE hvfhs_license_num IN ('HV0003', 'HV0005')
GROUP BY 1, 2
"""

SCAN_ZONE_LOOKUP = "SELECT CAST(LocationID AS INTEGER) AS LocationID, Borough, Zone, service_zone FROM taxi_zones"

DEDUPE_ZONE_SHAPES = """
SELECT LocationID, min(OBJECTID) AS OBJECTID, arg_min(geometry, OBJECTID) AS geometry
FROM zone_shapes GROUP BY LocationID
"""

JOIN_ZONE_LOOKUP = """
SELECT s.OBJECTID, s.LocationID, z.Borough, z.Zone, z.service_zone
FROM zone_shapes s JOIN taxi_zones z ON s.LocationID = z.LocationID
"""

JOIN_ZONE_STATS = f"""
WITH {_CURATED_CTE}, z AS ({_ZONE_EARNINGS_SELECT})
SELECT s.OBJECTID, s.LocationID, t.Zone, z.avg_earnings_per_hour, z.log_avg_earnings_per_hour, z.trips
FROM zone_shapes s JOIN taxi_zones t ON s.LocationID = t.LocationID JOIN z ON s.LocationID = z.PULocationID
"""

ZONE_METRIC_LAYER = f"""
WITH {_CURATED_CTE}, d AS (SELECT PULocationID, count(*) AS trip_count FROM curated GROUP BY PULocationID)
SELECT s.LocationID, d.trip_count
FROM (SELECT DISTINCT LocationID FROM zone_shapes) s LEFT JOIN d ON s.LocationID = d.PULocationID
"""

STREAM_CLEAN_TRIPS = CLEAN_TRIPS

STREAM_ZONE_HOUR_DEMAND = f"""
WITH {_CLEAN_CTE}
SELECT PULocationID, date_trunc('hour', pickup_datetime) AS pickup_hour, count(*) AS trips
FROM clean GROUP BY 1, 2
"""

STREAM_HOURLY_EARNINGS = f"""
WITH {_CLEAN_CTE}
SELECT date_trunc('hour', pickup_datetime) AS pickup_hour, count(*) AS trips,
       avg(earnings_per_hour) AS avg_earnings_per_hour
FROM clean GROUP BY 1
"""

MONTHLY_TRIPS = f"WITH {_CLEAN_CTE} SELECT month, count(*) AS trips FROM clean GROUP BY month"
MONTHLY_ROWS = f"WITH {_CLEAN_CTE} SELECT month, count(*) AS rows FROM clean GROUP BY month"

_BROKEN = {
    "licence": "hvfhs_license_num IN ('HV0003', 'HV0005')",
    "window": _WINDOW,
    "zone": "PULocationID BETWEEN 1 AND 263",
    "trip_miles": "trip_miles > 0.15",
    "trip_time": "trip_time > 60",
    "tips": "tips >= 0",
    "driver_pay": "driver_pay > 3",
}
REJECTED_TRIPS = f"""
SELECT * FROM (
  SELECT {_STUDY},
         list_filter([{", ".join(f"CASE WHEN coalesce({rule}, false) THEN NULL ELSE '{name}' END" for name, rule in _BROKEN.items())}],
                     lambda x: x IS NOT NULL) AS reasons
  FROM hvfhv_trips
) WHERE len(reasons) > 0
"""

WEATHER_LIFT_BY_ZONE_HOUR = f"""
WITH {_ENRICHED_CTE}, means AS (
  SELECT z.service_zone, e.day_of_week, e.hour_of_day, e.preciptype, count(*) AS trips, avg(e.earnings_per_hour) AS mean
  FROM enriched e LEFT JOIN taxi_zones z ON z.LocationID = e.PULocationID
  WHERE e.preciptype IS NOT NULL GROUP BY ALL
)
SELECT w.service_zone, w.day_of_week, w.hour_of_day, w.preciptype, w.trips, w.mean AS avg_earnings_per_hour,
       coalesce(d.trips, 0) AS dry_trips, d.mean AS dry_avg_earnings_per_hour, w.mean - d.mean AS lift
FROM means w LEFT JOIN means d
  ON d.preciptype = 'None' AND d.service_zone IS NOT DISTINCT FROM w.service_zone
 AND d.day_of_week = w.day_of_week AND d.hour_of_day = w.hour_of_day
WHERE w.preciptype <> 'None'
"""

# The trimmed trips with their drop-off zone.
_DROPOFF_CTE = f"""{_CLEAN_CTE.replace("FROM hvfhv_trips", ", CAST(DOLocationID AS INTEGER) AS DOLocationID FROM hvfhv_trips")},
{_trim_ctes()}"""

NET_ZONE_EARNINGS = f"""
WITH {_DROPOFF_CTE}, means AS (
  SELECT PULocationID AS a, DOLocationID AS b, avg(trip_time) AS back FROM t6 GROUP BY ALL
), net AS (
  SELECT t6.*, CASE WHEN PULocationID = DOLocationID THEN 0 ELSE coalesce(back, trip_time) END AS back
  FROM t6 LEFT JOIN means ON a = DOLocationID AND b = PULocationID
), zones AS (
  SELECT PULocationID, count(*) AS trips, avg(earnings_per_hour) AS gross,
         avg((driver_pay + tips) / ((trip_time + back) / 3600.0)) AS net
  FROM net GROUP BY PULocationID
)
SELECT PULocationID, trips, gross AS avg_earnings_per_hour, net AS avg_net_earnings_per_hour,
       CAST(row_number() OVER (ORDER BY gross DESC, PULocationID) AS INTEGER) AS gross_rank,
       CAST(row_number() OVER (ORDER BY net DESC, PULocationID) AS INTEGER) AS net_rank
FROM zones
"""

_CHAIN_STEPS = ", ".join(
    f"""s{k} AS MATERIALIZED (
  SELECT p.PULocationID AS zone, sum(p.times) AS trips, sum(p.pay + p.times * coalesce(s.pay, 0)) / sum(p.times) AS pay,
         sum(p.hours + p.times * coalesce(s.hours, 0)) / sum(p.times) AS hours
  FROM pairs p LEFT JOIN s{k - 1} s ON s.zone = p.DOLocationID GROUP BY ALL
)"""
    for k in range(1, 11)
)
TRIP_CHAIN_EARNINGS = f"""
WITH {_DROPOFF_CTE}, pairs AS MATERIALIZED (
  SELECT PULocationID, DOLocationID, count(*) AS times, sum(driver_pay + tips) AS pay, sum(trip_time / 3600.0) AS hours
  FROM t6 GROUP BY ALL
), s0 AS (SELECT DISTINCT PULocationID AS zone, 0.0 AS pay, 0.0 AS hours FROM pairs), {_CHAIN_STEPS}
SELECT zone AS PULocationID, CAST(trips AS BIGINT) AS trips, pay AS expected_earnings, hours AS expected_hours,
       pay / hours AS earnings_per_hour
FROM s10
"""

_POLICY_STEPS = ", ".join(
    f"""stay{k} AS MATERIALIZED (
  SELECT p.PULocationID AS b, sum(p.pay - c * p.hours + p.times * coalesce(v.gain, 0)) / sum(p.times) AS stay
  FROM pairs p CROSS JOIN mean_pay LEFT JOIN v{k - 1} v ON v.zone = p.DOLocationID GROUP BY ALL
), v{k} AS MATERIALIZED (
  SELECT a AS zone, max(stay - drive) AS gain FROM drives JOIN stay{k} USING (b) GROUP BY ALL
)"""
    for k in range(1, 11)
)
REPOSITION_POLICY = f"""
WITH {_DROPOFF_CTE}, pairs AS MATERIALIZED (
  SELECT PULocationID, DOLocationID, count(*) AS times, sum(driver_pay + tips) AS pay, sum(trip_time / 3600.0) AS hours
  FROM t6 GROUP BY ALL
), mean_pay AS (SELECT sum(pay) / sum(hours) AS c FROM pairs), drives AS MATERIALIZED (
  SELECT PULocationID AS a, DOLocationID AS b, c * hours / times AS drive FROM pairs, mean_pay WHERE PULocationID <> DOLocationID
  UNION ALL SELECT DISTINCT PULocationID, PULocationID, 0 FROM pairs
), v0 AS (SELECT DISTINCT PULocationID AS zone, 0.0 AS gain FROM pairs), {_POLICY_STEPS}
SELECT a AS PULocationID, b AS best_zone, stay - drive AS expected_gain, own AS stay_gain
FROM drives JOIN stay10 USING (b) JOIN (SELECT b AS a, stay AS own FROM stay10) USING (a)
QUALIFY row_number() OVER (PARTITION BY a ORDER BY stay - drive DESC, a <> b, b) = 1
"""

ZONE_PAIR_TRAVEL_TIMES = f"""
WITH {_CLEAN_CTE.replace("FROM hvfhv_trips", ", CAST(DOLocationID AS INTEGER) AS DOLocationID FROM hvfhv_trips")}, routes AS (
  SELECT * FROM clean WHERE DOLocationID BETWEEN 1 AND 263
), days AS (
  SELECT PULocationID, DOLocationID, quantile_cont(trip_time, 0.5) AS typical, quantile_cont(trip_time, 0.9) AS slow FROM routes GROUP BY ALL
), hours AS (
  SELECT PULocationID, DOLocationID, hour_of_day, count(*) AS trips, quantile_cont(trip_time, 0.5) AS own_typical,
         quantile_cont(trip_time, 0.9) AS own_slow
  FROM routes GROUP BY ALL
)
SELECT PULocationID, DOLocationID, hour_of_day, trips, if(trips >= 20, own_typical, typical) AS typical_time,
       if(trips >= 20, own_slow, slow) AS slow_time, if(trips >= 20, 'hour', 'day') AS basis
FROM hours JOIN days USING (PULocationID, DOLocationID)
"""

CONCURRENT_TRIPS = f"""
WITH {_CLEAN_CTE.replace("FROM hvfhv_trips", ", dropoff_datetime FROM hvfhv_trips")}, under_way AS MATERIALIZED (
  SELECT PULocationID, pickup_datetime AS a, dropoff_datetime AS b,
         unnest(generate_series(date_trunc('hour', pickup_datetime), dropoff_datetime - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS busy_hour
  FROM clean WHERE dropoff_datetime > pickup_datetime
), moments AS (SELECT DISTINCT PULocationID, busy_hour, greatest(a, busy_hour) AS moment FROM under_way), counted AS (
  SELECT PULocationID, busy_hour, moment, count(*) AS n
  FROM moments JOIN under_way USING (PULocationID, busy_hour) WHERE a <= moment AND moment < b GROUP BY ALL
), means AS (
  SELECT PULocationID, busy_hour, sum(epoch(least(b, busy_hour + INTERVAL 1 HOUR) - greatest(a, busy_hour))) / 3600 AS avg_trips
  FROM under_way GROUP BY ALL
)
SELECT PULocationID, busy_hour, n AS peak_trips, moment AS peak_time, avg_trips
FROM counted JOIN means USING (PULocationID, busy_hour)
QUALIFY row_number() OVER (PARTITION BY PULocationID, busy_hour ORDER BY n DESC, moment) = 1
"""

WEATHER_AS_OF = f"""
WITH {_CLEAN_CTE}, {_WEATHER_CTE}, known AS (
  SELECT * FROM weather WHERE feelslike IS NOT NULL AND precip IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY datetime ORDER BY feelslike, precip, preciptype) = 1
), latest AS (SELECT c.*, k.* FROM clean c ASOF LEFT JOIN known k ON c.pickup_datetime >= k.datetime)
SELECT pickup_datetime, PULocationID, earnings_per_hour,
       CASE WHEN fresh THEN datetime END AS datetime, CASE WHEN fresh THEN feelslike END AS feelslike,
       CASE WHEN fresh THEN precip END AS precip, CASE WHEN fresh THEN preciptype END AS preciptype
FROM (SELECT *, datetime + INTERVAL 3 HOUR >= pickup_datetime AS fresh FROM latest)
"""

STREAM_DEMAND_ALERTS = f"""
WITH {_CLEAN_CTE}, counts AS (
  SELECT PULocationID, date_trunc('hour', pickup_datetime) AS pickup_hour, count(*) AS n FROM clean GROUP BY ALL
), hours AS (
  SELECT unnest(generate_series(TIMESTAMP '2023-05-01 00:00:00', TIMESTAMP '2023-10-31 23:00:00', INTERVAL 1 HOUR)) AS pickup_hour
), usual AS (
  SELECT PULocationID, dayofweek(pickup_hour) AS d, hour(pickup_hour) AS h, avg(coalesce(n, 0)) AS usual, stddev_samp(coalesce(n, 0)) AS spread
  FROM (SELECT DISTINCT PULocationID FROM clean) CROSS JOIN hours LEFT JOIN counts USING (PULocationID, pickup_hour) GROUP BY ALL
)
SELECT PULocationID, pickup_hour, usual, CAST(greatest(floor(usual + 3 * spread) + 1, 3) AS BIGINT) AS alert_at
FROM counts JOIN usual USING (PULocationID)
WHERE month(pickup_hour) = 11 AND d = dayofweek(pickup_hour) AND h = hour(pickup_hour) AND n >= greatest(floor(usual + 3 * spread) + 1, 3)
"""

DISTINCT_ROUTES_BY_MONTH = f"""
WITH {_CLEAN_CTE.replace("FROM hvfhv_trips", ", DOLocationID FROM hvfhv_trips")}, routes AS (
  SELECT DISTINCT month, PULocationID, DOLocationID FROM clean WHERE DOLocationID IS NOT NULL
), months AS (SELECT DISTINCT month FROM routes), compared AS (
  SELECT m.month, r.month IS NOT NULL AS here, b.month IS NOT NULL AS before
  FROM months m JOIN (SELECT DISTINCT PULocationID, DOLocationID FROM routes) pairs ON true
  LEFT JOIN routes r ON r.month = m.month AND r.PULocationID = pairs.PULocationID AND r.DOLocationID = pairs.DOLocationID
  LEFT JOIN routes b ON b.month = m.month - 1 AND b.PULocationID = pairs.PULocationID AND b.DOLocationID = pairs.DOLocationID
)
SELECT month, count(*) FILTER (here) AS routes,
       CASE WHEN month > 5 THEN count(*) FILTER (here AND NOT before) END AS new_routes,
       CASE WHEN month > 5 THEN count(*) FILTER (here AND before) END AS kept_routes,
       CASE WHEN month > 5 THEN count(*) FILTER (before AND NOT here) END AS lost_routes
FROM compared GROUP BY month
"""

SERVICE_PAY_GAP = f"""
WITH {_CURATED_CTE}, cells AS (
  SELECT month, PULocationID, hour_of_day, floor(trip_miles) AS from_mile,
         count(*) FILTER (hvfhs_license_num = 'HV0003') AS nu, avg(earnings_per_hour) FILTER (hvfhs_license_num = 'HV0003') AS u,
         count(*) FILTER (hvfhs_license_num = 'HV0005') AS nl, avg(earnings_per_hour) FILTER (hvfhs_license_num = 'HV0005') AS l
  FROM curated GROUP BY ALL
), shares AS (
  SELECT month, u, l, nu / sum(nu) OVER (PARTITION BY month) AS p, nl / sum(nl) OVER (PARTITION BY month) AS q FROM cells WHERE nu > 0 AND nl > 0
), parts AS (SELECT month, sum((p + q) / 2 * (u - l)) AS pay_part, sum((u + l) / 2 * (p - q)) AS mix_part FROM shares GROUP BY month), means AS (
  SELECT month, avg(earnings_per_hour) FILTER (hvfhs_license_num = 'HV0003') AS uber_avg,
         avg(earnings_per_hour) FILTER (hvfhs_license_num = 'HV0005') AS lyft_avg FROM curated GROUP BY month
)
SELECT month, uber_avg, lyft_avg, uber_avg - lyft_avg AS gap, coalesce(pay_part, 0) AS pay_part, coalesce(mix_part, 0) AS mix_part,
       uber_avg - lyft_avg - coalesce(pay_part, 0) - coalesce(mix_part, 0) AS unmatched_part
FROM means LEFT JOIN parts USING (month) WHERE uber_avg IS NOT NULL AND lyft_avg IS NOT NULL
"""

RAIN_EFFECT_MATCHED = f"""
WITH {_CURATED_CTE}, {_WEATHER_CTE}, hours AS (
  SELECT datetime AS hour, coalesce(bool_or(precip > 0), false) AS wet, coalesce(bool_and(coalesce(precip = 0, false)), false) AS dry FROM weather GROUP BY ALL
), trips AS MATERIALIZED (
  SELECT row_number() OVER () AS id, c.*, CAST(pickup_datetime AS DATE) AS day, wet,
         CAST(pickup_datetime AS DATE) IN (SELECT Date FROM holidays WHERE Date IS NOT NULL) AS holiday
  FROM curated c JOIN hours ON hour = date_trunc('hour', pickup_datetime) WHERE wet OR dry
), matches AS (
  SELECT w.id, any_value(w.PULocationID) AS PULocationID, any_value(w.earnings_per_hour) AS pay, avg(d.earnings_per_hour) AS dry_pay
  FROM trips w LEFT JOIN trips d ON NOT d.wet AND w.hvfhs_license_num = d.hvfhs_license_num AND w.PULocationID = d.PULocationID
    AND w.day_of_week = d.day_of_week AND w.hour_of_day = d.hour_of_day AND w.holiday = d.holiday AND abs(w.day - d.day) <= 28
  WHERE w.wet GROUP BY w.id
)
SELECT service_zone, count(*) AS wet_trips, count(dry_pay) AS matched_trips, avg(pay) FILTER (dry_pay IS NOT NULL) AS wet_avg, avg(dry_pay) AS dry_avg,
       avg(pay) FILTER (dry_pay IS NOT NULL) - avg(dry_pay) AS effect
FROM matches LEFT JOIN taxi_zones ON LocationID = PULocationID GROUP BY service_zone
"""


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL."""
    return {
        "ingest_raw_trips": INGEST_RAW_TRIPS,
        "drop_unused_columns": DROP_UNUSED_COLUMNS,
        "filter_licence": FILTER_LICENCE,
        "filter_pickup_window": FILTER_PICKUP_WINDOW,
        "filter_pickup_zone": FILTER_PICKUP_ZONE,
        "filter_plausible_trips": FILTER_PLAUSIBLE_TRIPS,
        "time_features": TIME_FEATURES,
        "earnings_columns": EARNINGS_COLUMNS,
        "clean_trips": CLEAN_TRIPS,
        "table_shape": TABLE_SHAPE,
        "null_counts": NULL_COUNTS,
        "stage_retention": STAGE_RETENTION,
        "column_quartiles_exact": COLUMN_QUARTILES_EXACT,
        "column_moments": COLUMN_MOMENTS,
        "zscore_column": ZSCORE_COLUMN,
        "zscore_columns": ZSCORE_COLUMNS,
        "iqr_trim_sequential_exact": IQR_TRIM_SEQUENTIAL_EXACT,
        "ingest_weather": INGEST_WEATHER,
        "weather_features": WEATHER_FEATURES,
        "weather_hour_check": WEATHER_HOUR_CHECK,
        "holiday_calendar": HOLIDAY_CALENDAR,
        "join_weather_hourly": JOIN_WEATHER_HOURLY,
        "flag_public_holidays": FLAG_PUBLIC_HOLIDAYS,
        "enrich_trips": ENRICH_TRIPS,
        "category_index": CATEGORY_INDEX,
        "hash_sample_trips": HASH_SAMPLE_TRIPS,
        "label_codes": LABEL_CODES,
        "log_earnings_per_hour": LOG_EARNINGS_PER_HOUR,
        "write_curated_months": WRITE_CURATED_MONTHS,
        "resume_curate_after_stop": MONTHLY_TRIPS,
        "zone_earnings": ZONE_EARNINGS,
        "zone_demand": ZONE_DEMAND,
        "hourly_profile": HOURLY_PROFILE,
        "hourly_pivot": HOURLY_PIVOT,
        "service_boxplot": SERVICE_BOXPLOT,
        "zone_classes": ZONE_CLASSES,
        "zone_month_earnings": ZONE_MONTH_EARNINGS,
        "service_hour_earnings": SERVICE_HOUR_EARNINGS,
        "earnings_by_weather": EARNINGS_BY_WEATHER,
        "weather_coverage_by_month": WEATHER_COVERAGE_BY_MONTH,
        "service_zone_earnings": SERVICE_ZONE_EARNINGS,
        "zone_hour_demand": ZONE_HOUR_DEMAND,
        "tip_share_by_zone": TIP_SHARE_BY_ZONE,
        "scan_zone_lookup": SCAN_ZONE_LOOKUP,
        "dedupe_zone_shapes": DEDUPE_ZONE_SHAPES,
        "join_zone_lookup": JOIN_ZONE_LOOKUP,
        "join_zone_stats": JOIN_ZONE_STATS,
        "zone_metric_layer": ZONE_METRIC_LAYER,
        "stream_clean_trips": STREAM_CLEAN_TRIPS,
        "stream_zone_hour_demand": STREAM_ZONE_HOUR_DEMAND,
        "stream_hourly_earnings": STREAM_HOURLY_EARNINGS,
        "incremental_ingest_months": MONTHLY_ROWS,
        "rejected_trips": REJECTED_TRIPS,
        "weather_lift_by_zone_hour": WEATHER_LIFT_BY_ZONE_HOUR,
        "net_zone_earnings": NET_ZONE_EARNINGS,
        "trip_chain_earnings": TRIP_CHAIN_EARNINGS,
        "reposition_policy": REPOSITION_POLICY,
        "distinct_routes_by_month": DISTINCT_ROUTES_BY_MONTH,
        "service_pay_gap": SERVICE_PAY_GAP,
        "rain_effect_matched": RAIN_EFFECT_MATCHED,
        "concurrent_trips": CONCURRENT_TRIPS,
        "zone_pair_travel_times": ZONE_PAIR_TRAVEL_TIMES,
        "weather_as_of": WEATHER_AS_OF,
        "stream_demand_alerts": STREAM_DEMAND_ALERTS,
    }
