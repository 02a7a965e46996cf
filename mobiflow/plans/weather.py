"""Jobs over weather responses."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.functions.times import ntz, seconds_between
from mobiflow.operators.weather import (
    MEASURES,
    classify_weather,
    current_weather,
    fct_hourly_weather,
    forecast_rows,
    weather_hours,
)
from mobiflow.config import DATA_NOW
from mobiflow.operators.incremental import advance_checkpoint
from mobiflow.plans.loads import append_versions, land_run_hours, read_back
from mobiflow.session import configure_session, work_dir
from mobiflow.sources.tables import read_table

RESPONSE_COLUMNS = ["fetched_at", "kind", "hourly"]


def _responses(spark: SparkSession, root: str) -> DataFrame:
    configure_session(spark)
    return read_table(spark, root, "weather_responses", RESPONSE_COLUMNS)


def current_hours(spark: SparkSession, root: str) -> DataFrame:
    """Per run hour, the row for that hour from the run's latest response."""
    return current_weather(_responses(spark, root))


def forecast_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every forecast version of every hour, told apart by fetch time."""
    return forecast_rows(_responses(spark, root))


CURRENT_COLUMNS = ["run_date", "run_hour", "time", "time_cet", *MEASURES]
FORECAST_COLUMNS = ["forecast_fetched_at", "time", "time_cet", *MEASURES]


def ingest_current_weather(spark: SparkSession, root: str) -> DataFrame:
    """The landed weather table: each run hour's partition replaced by that run's row."""
    table = work_dir(spark, "landed_weather")
    rows = current_hours(spark, root)
    land_run_hours(rows, table, _responses(spark, root))
    return read_back(spark, table, rows, CURRENT_COLUMNS)


def load_weather_forecast(spark: SparkSession, root: str, now: datetime = DATA_NOW) -> DataFrame:
    """The raw forecast table after appending every version that it did not hold.

    The forecast checkpoint is the newest forecast hour, capped at now.
    """
    table, state = work_dir(spark, "raw_weather_forecast"), work_dir(spark, "load_state")
    rows = forecast_versions(spark, root)
    append_versions(spark, rows, table, ["forecast_fetched_at", "time"], work_dir(spark, "staging"))
    stored = read_back(spark, table, rows, FORECAST_COLUMNS)
    advance_checkpoint(spark, state, "raw_weather_forecast", stored, "time", now=now)
    return stored


def classified_hours(spark: SparkSession, root: str) -> DataFrame:
    """Observed hours with labels, before the fact's cutoff."""
    return classify_weather(weather_hours(current_weather(_responses(spark, root))))


def build_fct_hourly_weather(spark: SparkSession, root: str) -> DataFrame:
    """Weather fact: one row per UTC hour with measures, condition, bands and anomaly label."""
    return fct_hourly_weather(classified_hours(spark, root))


def latest_forecast_per_hour(spark: SparkSession, root: str, arrived_before: datetime | None = None) -> DataFrame:
    """For each hour, the most recent forecast issued before the hour began.

    With ``arrived_before``, only of the forecasts fetched before that time.
    """
    responses = _responses(spark, root)
    if arrived_before is not None:
        responses = responses.where(F.col("fetched_at") < ntz(arrived_before))
    fc = forecast_rows(responses).where(F.col("forecast_fetched_at") < F.col("time"))
    best = fc.groupBy("time").agg(
        F.max_by(F.struct("forecast_fetched_at", *MEASURES), F.col("forecast_fetched_at")).alias("f")
    )
    return best.select(
        "time",
        F.col("f.forecast_fetched_at").alias("forecast_fetched_at"),
        F.floor(seconds_between(F.col("f.forecast_fetched_at"), F.col("time")) / 3600).cast("long").alias("lead_hours"),
        *[F.col(f"f.{m}").alias(m) for m in MEASURES],
    )


def weather_forecast_error(spark: SparkSession, root: str) -> DataFrame:
    """Forecast skill per lead day against the observed weather of the same hour."""
    responses = _responses(spark, root)
    observed = weather_hours(current_weather(responses)).select(
        F.col("timestamp_utc").alias("time"), *[F.col(m).alias(f"obs_{m}") for m in MEASURES]
    )
    fc = forecast_rows(responses).where(F.col("time") >= F.col("forecast_fetched_at"))
    pairs = fc.join(observed, "time").withColumn(
        "lead_day", F.floor(seconds_between("forecast_fetched_at", "time") / 86400).cast("int")
    )
    p, op = F.col("precipitation"), F.col("obs_precipitation")
    hit = F.when(p.isNotNull() & op.isNotNull(), (((p > 0) & (op > 0)) | ((p <= 0) & (op <= 0))).cast("double"))
    return pairs.groupBy("lead_day").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(F.abs(F.col("temperature_2m") - F.col("obs_temperature_2m"))).alias("mae_temperature"),
        F.avg(F.abs(F.col("windspeed_10m") - F.col("obs_windspeed_10m"))).alias("mae_windspeed"),
        F.avg(hit).alias("rain_hit_rate"),
    )


# Reference SQL (DuckDB) over the weather_responses table. Rows pair the
# hourly arrays by position up to the shortest array; times are UTC minutes.
WEATHER_ROWS_CTE = r"""
WITH sized AS (
    SELECT fetched_at, kind, hourly,
           least(coalesce(len(hourly.time), 0), coalesce(len(hourly.temperature_2m), 0),
                 coalesce(len(hourly.precipitation), 0), coalesce(len(hourly.precipitation_probability), 0),
                 coalesce(len(hourly.visibility), 0), coalesce(len(hourly.windspeed_10m), 0)) AS n
    FROM weather_responses
), positions AS (
    SELECT fetched_at, kind, hourly, UNNEST(range(1, n + 1)) AS i FROM sized WHERE n > 0
), wx AS (
    SELECT fetched_at, kind,
           CASE WHEN regexp_full_match(hourly.time[i], '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}')
                THEN try_strptime(hourly.time[i], '%Y-%m-%dT%H:%M') END AS time,
           hourly.temperature_2m[i] AS temperature_2m, hourly.precipitation[i] AS precipitation,
           hourly.precipitation_probability[i] AS precipitation_probability,
           hourly.visibility[i] AS visibility, hourly.windspeed_10m[i] AS windspeed_10m
    FROM positions
), wx_local AS (
    SELECT *, (time AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/Paris' AS time_cet FROM wx
)
"""

CURRENT_WEATHER_SQL = WEATHER_ROWS_CTE + """
, latest AS (
    SELECT * FROM wx_local
    WHERE fetched_at = (SELECT MAX(fetched_at) FROM weather_responses w
                        WHERE date_trunc('hour', w.fetched_at) = date_trunc('hour', wx_local.fetched_at))
)
SELECT CAST(fetched_at AS DATE) AS run_date, CAST(hour(fetched_at) AS INTEGER) AS run_hour, time, time_cet,
       temperature_2m, precipitation, precipitation_probability, visibility, windspeed_10m
FROM latest WHERE time = date_trunc('hour', fetched_at)
"""

FORECAST_VERSIONS_SQL = WEATHER_ROWS_CTE + """
SELECT fetched_at AS forecast_fetched_at, time, time_cet,
       temperature_2m, precipitation, precipitation_probability, visibility, windspeed_10m
FROM wx_local WHERE kind = 'forecast_7d'
"""

LATEST_FORECAST_SQL = WEATHER_ROWS_CTE + """
SELECT time, fetched_at AS forecast_fetched_at,
       CAST(floor((epoch(time) - epoch(fetched_at)) / 3600) AS BIGINT) AS lead_hours,
       temperature_2m, precipitation, precipitation_probability, visibility, windspeed_10m
FROM wx_local
WHERE kind = 'forecast_7d' AND fetched_at < time
QUALIFY ROW_NUMBER() OVER (PARTITION BY time ORDER BY fetched_at DESC) = 1
"""

# Observed hours (the current-hour rows) with condition, bands and anomaly label.
CLASSIFIED_HOURS_CTE = CURRENT_WEATHER_SQL.replace(
    "SELECT CAST(fetched_at AS DATE) AS run_date", ", current_rows AS (SELECT CAST(fetched_at AS DATE) AS run_date", 1
) + r""")
, classified AS (
    SELECT time AS timestamp_utc, (time AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/Paris' AS timestamp_cet,
           temperature_2m, precipitation, precipitation_probability, visibility, windspeed_10m,
           CASE WHEN precipitation > 0.1 AND temperature_2m <= 1 THEN 'snow'
                WHEN precipitation > 0.1 AND temperature_2m > 1 THEN 'rain'
                WHEN visibility < 1000 THEN 'fog'
                WHEN precipitation = 0 AND visibility >= 10000 THEN 'clear'
                ELSE 'cloudy' END AS general_weather_condition,
           CASE WHEN temperature_2m < 0 THEN 'cold' WHEN temperature_2m < 15 THEN 'mild'
                WHEN temperature_2m < 25 THEN 'warm' ELSE 'hot' END AS temperature_category,
           CASE WHEN precipitation = 0 THEN 'none' WHEN precipitation < 2 THEN 'light'
                WHEN precipitation < 10 THEN 'moderate' ELSE 'heavy' END AS precipitation_category,
           CASE WHEN precipitation_probability < 20 THEN 'low' WHEN precipitation_probability < 60 THEN 'medium'
                ELSE 'high' END AS precipitation_probability_category,
           CASE WHEN windspeed_10m < 2 THEN 'calm' WHEN windspeed_10m < 8 THEN 'breezy'
                WHEN windspeed_10m < 17 THEN 'windy' ELSE 'storm' END AS wind_category,
           CASE WHEN visibility < 1000 THEN 'poor' WHEN visibility < 10000 THEN 'moderate' ELSE 'good' END AS visibility_category,
           CASE WHEN temperature_2m < -40 OR temperature_2m > 50 OR precipitation > 50 OR windspeed_10m > 40
                     OR visibility < 0 OR visibility > 150000 THEN 'very anormal'
                WHEN temperature_2m < -30 OR temperature_2m > 45 OR precipitation > 20 OR windspeed_10m > 25
                     OR visibility < 100 OR visibility > 100000 THEN 'anormal'
                ELSE 'none' END AS anormality_category
    FROM current_rows
)
"""

WEATHER_FACT_SQL = CLASSIFIED_HOURS_CTE + """
SELECT timestamp_utc, timestamp_cet, CAST(timestamp_cet AS DATE) AS date_cet, CAST(hour(timestamp_cet) AS INTEGER) AS hour_cet,
       temperature_2m, precipitation, precipitation_probability * 0.01 AS precipitation_probability, visibility, windspeed_10m,
       general_weather_condition, temperature_category, precipitation_category, precipitation_probability_category,
       wind_category, visibility_category, anormality_category
FROM classified WHERE timestamp_cet >= TIMESTAMP '2025-09-29 00:00:00'
"""

FORECAST_ERROR_SQL = WEATHER_ROWS_CTE + """
, observed AS (
    SELECT * FROM wx_local
    WHERE fetched_at = (SELECT MAX(fetched_at) FROM weather_responses w
                        WHERE date_trunc('hour', w.fetched_at) = date_trunc('hour', wx_local.fetched_at))
      AND time = date_trunc('hour', fetched_at)
), pairs AS (
    SELECT f.*, o.temperature_2m AS o_t, o.windspeed_10m AS o_w, o.precipitation AS o_p,
           CAST(floor((epoch(f.time) - epoch(f.fetched_at)) / 86400) AS INTEGER) AS lead_day
    FROM wx_local f JOIN observed o ON f.time = o.time
    WHERE f.kind = 'forecast_7d' AND f.time >= f.fetched_at
)
SELECT lead_day, COUNT(*) AS pairs,
       AVG(abs(temperature_2m - o_t)) AS mae_temperature,
       AVG(abs(windspeed_10m - o_w)) AS mae_windspeed,
       AVG(CASE WHEN precipitation IS NOT NULL AND o_p IS NOT NULL
                THEN CASE WHEN (precipitation > 0 AND o_p > 0) OR (precipitation <= 0 AND o_p <= 0) THEN 1.0 ELSE 0.0 END END) AS rain_hit_rate
FROM pairs GROUP BY lead_day
"""
