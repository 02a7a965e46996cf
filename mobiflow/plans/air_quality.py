"""Jobs over air-quality locations and sensor responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.operators.air_quality import MEASUREMENT_COLUMNS, active_sensors, flatten_air_quality, latest_measurements
from mobiflow.plans.loads import land_run_hours, read_back, upsert_measurements, with_run_hour
from mobiflow.plans.weather import CLASSIFIED_HOURS_CTE, classified_hours
from mobiflow.session import configure_session, work_dir
from mobiflow.sources.tables import read_table


def list_active_sensors(spark: SparkSession, root: str) -> DataFrame:
    """Sensors to fetch: those of recent locations inside the city box."""
    configure_session(spark)
    locations = read_table(spark, root, "aq_locations", ["location_id", "name", "lastUpdated", "coordinates", "sensors"])
    return active_sensors(locations)


def measurement_rows(spark: SparkSession, root: str) -> DataFrame:
    """One measurement row per usable result of an active sensor's response."""
    responses = read_table(spark, root, "aq_responses", ["sensor_id", "location_id", "fetched_at", "results"])
    return flatten_air_quality(responses, list_active_sensors(spark, root))


def measurements(spark: SparkSession, root: str) -> DataFrame:
    """One row per sensor and time, from the latest response carrying it."""
    return latest_measurements(measurement_rows(spark, root))


INGEST_COLUMNS = [
    "timestamp", "timestamp_cet", "value", "unit", "sensor_id", "location_id", "parameter", "location_name", "fetched_at",
]


def ingest_air_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measurements landed under the run hour of their fetch, each run hour replaced."""
    table = work_dir(spark, "landed_air_quality")
    rows = with_run_hour(measurement_rows(spark, root))
    land_run_hours(rows, table, read_table(spark, root, "aq_responses", ["fetched_at"]))
    return read_back(spark, table, rows, INGEST_COLUMNS)


def load_air_quality(spark: SparkSession, root: str) -> DataFrame:
    """The air-quality table after upserting by sensor and time over the lookback window."""
    table, state = work_dir(spark, "raw_air_quality"), work_dir(spark, "load_state")
    rows = measurements(spark, root)
    upsert_measurements(spark, rows, table, state, work_dir(spark, "staging"))
    return read_back(spark, table, rows, MEASUREMENT_COLUMNS)


def air_quality_hourly_by_parameter(spark: SparkSession, root: str) -> DataFrame:
    """Per pollutant, unit and UTC hour: sensors, mean and maximum value."""
    return measurements(spark, root).groupBy("parameter", "unit", F.col("timestamp").alias("hour_utc")).agg(
        F.count_distinct("sensor_id").alias("sensors"),
        F.avg("value").alias("mean_value"),
        F.max("value").alias("max_value"),
    )


def air_quality_daily_location(spark: SparkSession, root: str) -> DataFrame:
    """Per location, pollutant, unit and local day: hours, mean, minimum and maximum."""
    rows = measurements(spark, root)
    return rows.groupBy("location_id", "parameter", "unit", F.to_date("timestamp_cet").alias("day_cet")).agg(
        F.max("location_name").alias("location_name"),
        F.count_distinct("timestamp").alias("hours"),
        F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    ).select("location_id", "location_name", "parameter", "unit", "day_cet", "hours", "mean_value", "min_value", "max_value")


def air_quality_by_wind(spark: SparkSession, root: str) -> DataFrame:
    """Mean pollutant level per wind band of the same UTC hour."""
    weather = classified_hours(spark, root).select(F.col("timestamp_utc").alias("timestamp"), "wind_category")
    joined = measurements(spark, root).join(weather, "timestamp")
    return joined.groupBy("parameter", "unit", "wind_category").agg(
        F.count(F.lit(1)).alias("measurements"),
        F.count_distinct("sensor_id").alias("sensors"),
        F.avg("value").alias("mean_value"),
    )


# Reference SQL (DuckDB) over aq_locations and aq_responses. ISO UTC times end
# in Z or +00:00 and may carry up to six fractional digits.
AIR_QUALITY_CTE = r"""
WITH loc AS (
    SELECT location_id, name, coordinates, sensors,
           CASE WHEN regexp_full_match(lastUpdated, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|\+00:00)')
                THEN try_strptime(left(lastUpdated, 19), '%Y-%m-%dT%H:%M:%S') END AS updated
    FROM aq_locations
), sensors AS (
    SELECT s.id AS sensor_id, location_id, coalesce(s.parameter.name, '') AS parameter,
           coalesce(name, 'Unknown') AS location_name
    FROM (
        SELECT *, UNNEST(sensors) AS s FROM loc
        WHERE coordinates.longitude BETWEEN 2.2241 AND 2.4699
          AND coordinates.latitude BETWEEN 48.8156 AND 48.9021
          AND NOT coalesce(updated < TIMESTAMP '2025-11-02 12:00:00' - INTERVAL 7 DAY, false)
    )
), res AS (
    SELECT r.sensor_id, r.location_id, r.fetched_at, s.parameter, s.location_name, UNNEST(r.results) AS x
    FROM aq_responses r JOIN sensors s ON r.sensor_id = s.sensor_id AND r.location_id = s.location_id
    WHERE r.results IS NOT NULL
), parsed AS (
    SELECT CASE WHEN regexp_full_match(x.period.datetimeFrom.utc, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|\+00:00)')
                THEN try_strptime(left(x.period.datetimeFrom.utc, 19), '%Y-%m-%dT%H:%M:%S')
                     + to_microseconds(CAST(rpad(regexp_extract(x.period.datetimeFrom.utc, '\.(\d{1,6})', 1), 6, '0') AS BIGINT))
           END AS timestamp,
           try_cast(x.value AS DOUBLE) AS value, x.parameter.units AS unit,
           sensor_id, location_id, parameter, location_name, fetched_at
    FROM res
), measured AS (
    SELECT timestamp, (timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/Paris' AS timestamp_cet, value, unit,
           sensor_id, location_id, parameter, location_name, fetched_at
    FROM parsed
    WHERE timestamp IS NOT NULL AND value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value)
), latest AS (
    SELECT * FROM measured
    QUALIFY ROW_NUMBER() OVER (PARTITION BY sensor_id, timestamp ORDER BY fetched_at DESC, value DESC) = 1
)
"""

ACTIVE_SENSORS_SQL = AIR_QUALITY_CTE + "SELECT sensor_id, location_id, parameter, location_name FROM sensors"

MEASUREMENTS_SQL = AIR_QUALITY_CTE + """
SELECT timestamp, timestamp_cet, value, unit, sensor_id, location_id, parameter, location_name, fetched_at FROM measured
"""

LATEST_MEASUREMENTS_SQL = AIR_QUALITY_CTE + """
SELECT sensor_id, timestamp, timestamp_cet, value, unit, location_id, parameter, location_name FROM latest
"""

HOURLY_BY_PARAMETER_SQL = AIR_QUALITY_CTE + """
SELECT parameter, unit, timestamp AS hour_utc, COUNT(DISTINCT sensor_id) AS sensors,
       AVG(value) AS mean_value, MAX(value) AS max_value
FROM latest GROUP BY parameter, unit, timestamp
"""

DAILY_LOCATION_SQL = AIR_QUALITY_CTE + """
SELECT location_id, MAX(location_name) AS location_name, parameter, unit, CAST(timestamp_cet AS DATE) AS day_cet,
       COUNT(DISTINCT timestamp) AS hours, AVG(value) AS mean_value, MIN(value) AS min_value, MAX(value) AS max_value
FROM latest GROUP BY location_id, parameter, unit, CAST(timestamp_cet AS DATE)
"""

# Joined with the observed weather hours' reference SQL (every hour with a row).
BY_WIND_SQL = AIR_QUALITY_CTE + """
, weather_hours AS (
""" + CLASSIFIED_HOURS_CTE.replace("WITH sized AS", "SELECT * FROM (WITH sized AS", 1) + """SELECT timestamp_utc, wind_category FROM classified)
)
SELECT parameter, unit, wind_category, COUNT(*) AS measurements, COUNT(DISTINCT sensor_id) AS sensors,
       AVG(value) AS mean_value
FROM latest l JOIN weather_hours w ON l.timestamp = w.timestamp_utc
GROUP BY parameter, unit, wind_category
"""
