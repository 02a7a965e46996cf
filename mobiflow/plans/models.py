"""Model jobs over the hourly station fact, weather and the calendar."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.functions.times import ntz
from mobiflow.operators.models import (
    WEATHER_TERMS,
    empty_risk,
    forecast_bikes,
    hourly_profile,
    next_day_start,
    ols,
    station_hour_features,
    usage_clusters,
)
from mobiflow.plans import inputs
from mobiflow.plans.calendar import build_dim_calendar
from mobiflow.plans.weather import build_fct_hourly_weather, classified_hours, latest_forecast_per_hour


def occupancy_weather_regression(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares fit of the hourly empty share on temperature, precipitation and wind."""
    weather = build_fct_hourly_weather(spark, root).select(
        F.col("timestamp_utc").alias("last_reported_hourly_utc"), *WEATHER_TERMS
    )
    rows = inputs.station_fact(spark, root).join(weather, "last_reported_hourly_utc")
    return ols(rows, "pct_time_empty", WEATHER_TERMS)


def empty_risk_scores(spark: SparkSession, root: str, holdout: timedelta = timedelta(days=7)) -> tuple[DataFrame, float]:
    fact = inputs.station_fact(spark, root).checkpoint()
    forecast = latest_forecast_per_hour(spark, root).select(F.col("time").alias("timestamp_utc"), *WEATHER_TERMS)
    # Without a forecast for the coming hour, the weather of the hour before it is what is known.
    hour_before = classified_hours(spark, root).select(
        (F.col("timestamp_utc") + F.expr("INTERVAL 1 HOUR")).alias("timestamp_utc"), *WEATHER_TERMS
    )
    weather = forecast.unionByName(hour_before.join(forecast, "timestamp_utc", "left_anti"))
    features = station_hour_features(fact, weather, build_dim_calendar(spark, root)).checkpoint()
    split_at = next_day_start(fact) - holdout
    return empty_risk(features, split_at)


def station_empty_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Per station and coming hour: probability of an empty report, trained before a held-out week."""
    scores, _ = empty_risk_scores(spark, root)
    return scores


def bikes_availability_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Hourly mean bikes per station for the day after the data, from history and forecast weather."""
    fact = inputs.station_fact(spark, root).checkpoint()
    start = ntz(next_day_start(fact))
    hours = F.sequence(start, start + F.expr("INTERVAL 23 HOURS"), F.expr("INTERVAL 1 HOUR"))
    targets = fact.select("station_id").distinct().select("station_id", F.explode(hours).alias("hour_utc"))
    return forecast_bikes(fact, latest_forecast_per_hour(spark, root), targets)


def station_usage_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Stations clustered by their typical-day profile, labelled residential, commuter or leisure."""
    return usage_clusters(hourly_profile(inputs.station_fact(spark, root)))
