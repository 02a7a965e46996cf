"""Weather responses: flattening, current-hour ingest, forecasts and the hourly fact."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiflow.config import FACT_START, LOCAL_TZ
from mobiflow.functions.categories import weather_labels
from mobiflow.functions.times import floor_hour, local_to_utc, ntz, parse_utc_minute, to_local

MEASURES = ["temperature_2m", "precipitation", "precipitation_probability", "visibility", "windspeed_10m"]


def flatten_weather(responses: DataFrame, tz: str = LOCAL_TZ, keep: list[str] | None = None) -> DataFrame:
    """One row per response and array position.

    ``hourly.time`` is paired with the five measure arrays by position,
    stopping at the shortest of the six (a missing array counts as empty).
    """
    keep = keep or ["fetched_at", "kind"]
    arrays = ["time", *MEASURES]
    n = F.least(*[F.coalesce(F.size(F.col(f"hourly.{a}")), F.lit(0)) for a in arrays])
    zipped = F.arrays_zip(*[F.col(f"hourly.{a}").alias(a) for a in arrays])
    rows = responses.select(*keep, F.explode(F.slice(zipped, 1, n)).alias("r"))
    t = parse_utc_minute(F.col("r.time"))
    return rows.select(
        *keep,
        t.alias("time"),
        to_local(t, tz).alias("time_cet"),
        *[F.col(f"r.{m}").alias(m) for m in MEASURES],
    )


def latest_per_run_hour(responses: DataFrame) -> DataFrame:
    """Per UTC run hour, only the latest response: landing replaces the hour."""
    runs = responses.withColumns({"run_date": F.to_date("fetched_at"), "run_hour": F.hour("fetched_at")})
    latest = runs.groupBy("run_date", "run_hour").agg(F.max("fetched_at").alias("fetched_at"))
    return runs.join(latest, ["run_date", "run_hour", "fetched_at"], "left_semi")


def current_weather(responses: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """The row of each run hour's latest response whose time is that hour."""
    rows = flatten_weather(latest_per_run_hour(responses), tz, keep=["fetched_at", "run_date", "run_hour"])
    return rows.where(F.col("time") == floor_hour("fetched_at")).select(
        "run_date", "run_hour", "time", "time_cet", *MEASURES
    )


def forecast_rows(responses: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Every forecast version: one row per forecast response and hour."""
    rows = flatten_weather(responses.where(F.col("kind") == "forecast_7d"), tz, keep=["fetched_at"])
    return rows.select(F.col("fetched_at").alias("forecast_fetched_at"), "time", "time_cet", *MEASURES)


FACT_COLUMNS = [
    "timestamp_utc",
    "timestamp_cet",
    "date_cet",
    "hour_cet",
    *MEASURES,
    "general_weather_condition",
    "temperature_category",
    "precipitation_category",
    "precipitation_probability_category",
    "wind_category",
    "visibility_category",
    "anormality_category",
]


def classify_weather(hours: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Local time recomputed from UTC, the general condition and the bands."""
    local = to_local("timestamp_utc", tz)
    return hours.withColumns(
        {"timestamp_cet": local, "date_cet": F.to_date(local), "hour_cet": F.hour(local), **weather_labels()}
    )


def weather_hours(current: DataFrame) -> DataFrame:
    """Observed weather per UTC hour, from the landed current-hour rows."""
    return current.select(F.col("time").alias("timestamp_utc"), *MEASURES)


def fct_hourly_weather(classified: DataFrame, start_date: date = FACT_START) -> DataFrame:
    """Local hours from the cutoff; probability rescaled to 0-1 after banding."""
    return classified.where(F.col("timestamp_utc") >= ntz(local_to_utc(datetime.combine(start_date, time())))).withColumn(
        "precipitation_probability", F.col("precipitation_probability") * F.lit(0.01)
    ).select(*FACT_COLUMNS)
