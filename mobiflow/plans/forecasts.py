"""Training data for availability forecasts, and how well the forecast did."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.functions.times import local_to_utc, ntz
from mobiflow.operators.known_reports import HOUR, newest_known_report
from mobiflow.operators.models import forecast_bikes
from mobiflow.plans import inputs
from mobiflow.plans.calendar import build_dim_calendar
from mobiflow.plans.weather import latest_forecast_per_hour
from mobiflow.session import work_dir
from mobiflow.sources.sinks import replace_table

# By then everything has arrived.
END_OF_TIME = datetime(9999, 1, 1)

LAST_WEEK = [date(2025, 10, 26) + timedelta(days=n) for n in range(7)]


def build_forecast_features(spark: SparkSession, root: str) -> DataFrame:
    """Per station-hour, what was known before the hour began next to what then happened.

    Stored for model training. Anything not known stays null.
    """
    fact = inputs.station_fact(spark, root).select(
        "station_id", HOUR, "last_reported_date_cet", "avg_num_bikes_available", "pct_time_empty"
    ).checkpoint()
    week_ago = fact.select(
        "station_id", (F.col(HOUR) + F.expr("INTERVAL 168 HOURS")).alias(HOUR), F.col("avg_num_bikes_available").alias("bikes_week_ago")
    )
    weather = latest_forecast_per_hour(spark, root).select(
        F.col("time").alias(HOUR),
        F.col("temperature_2m").alias("forecast_temperature_2m"),
        F.col("precipitation").alias("forecast_precipitation"),
    )
    days = build_dim_calendar(spark, root).select(F.col("date_of_day").alias("last_reported_date_cet"), "is_weekend", "is_holiday")
    rows = (
        newest_known_report(fact, inputs.status_reports(spark, root))
        .join(week_ago, ["station_id", HOUR], "left")
        .join(weather, HOUR, "left")
        .join(days, "last_reported_date_cet", "left")
    )
    table = work_dir(spark, "forecast_features")
    replace_table(
        rows.select(
            "station_id", HOUR, "known_bikes", "known_age_minutes", "bikes_week_ago", "forecast_temperature_2m",
            "forecast_precipitation", "is_weekend", "is_holiday", "avg_num_bikes_available", "pct_time_empty",
        ),
        table,
    )
    return spark.read.parquet(table)


def hours_with_week_before(fact: DataFrame) -> DataFrame:
    """Station-hours with their bikes and those at the same local hour seven days earlier, both known."""
    known = fact.where(F.col("avg_num_bikes_available").isNotNull())
    local = F.col("last_reported_hourly_cet")
    before = known.select(
        "station_id", (local + F.expr("INTERVAL 7 DAYS")).alias("last_reported_hourly_cet"), F.col("avg_num_bikes_available").alias("naive")
    )
    # The hour that the autumn clock change repeats has two rows; one of them is enough to compare with.
    before = before.groupBy("station_id", "last_reported_hourly_cet").agg(F.avg("naive").alias("naive"))
    return known.join(before, ["station_id", "last_reported_hourly_cet"]).select(
        "station_id", F.col(HOUR).alias("hour_utc"), F.col("last_reported_date_cet").alias("date_cet"),
        F.col("avg_num_bikes_available").alias("actual"), "naive",
    )


def backtest_bikes_forecast(spark: SparkSession, root: str, days: list[date] = LAST_WEEK) -> DataFrame:
    """Per local day, the error of the availability forecast and of repeating the week before.

    For each day the model is fitted anew on what had arrived before the day's midnight.
    """
    midnights = [local_to_utc(datetime.combine(day, time())) for day in days]
    *known, fact = inputs.station_facts_known_at(spark, root, [*midnights, END_OF_TIME])
    scored = hours_with_week_before(fact).where(F.col("date_cet").isin(days)).checkpoint()
    forecasts = []
    for day, midnight, fact in zip(days, midnights, known):
        history = fact.where(F.col(HOUR) < ntz(midnight)).checkpoint()
        targets = scored.where(F.col("date_cet") == day).select("station_id", "hour_utc")
        weather = latest_forecast_per_hour(spark, root, midnight)
        forecasts.append(forecast_bikes(history, weather, targets).select("station_id", "hour_utc", "forecast_bikes"))
    errors = scored.join(reduce(DataFrame.union, forecasts), ["station_id", "hour_utc"]).groupBy("date_cet").agg(
        F.count(F.lit(1)).alias("station_hours"),
        F.avg(F.abs(F.col("actual") - F.col("naive"))).alias("naive_mae"),
        F.avg(F.abs(F.col("actual") - F.col("forecast_bikes"))).alias("model_mae"),
    )
    every_day = spark.createDataFrame([(d,) for d in days], "date_cet date")
    return every_day.join(errors, "date_cet", "left").select(
        "date_cet", F.coalesce("station_hours", F.lit(0)).alias("station_hours"), "naive_mae", "model_mae"
    )
