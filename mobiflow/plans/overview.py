"""The city's hours side by side: stations, weather, air quality and disruptions."""

from __future__ import annotations

from datetime import datetime, time
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mobiflow.config import DATA_NOW, FACT_START
from mobiflow.functions.times import floor_hour, local_to_utc, ntz, to_local
from mobiflow.operators.disruptions import drop_informational
from mobiflow.plans import inputs
from mobiflow.plans.air_quality import measurements
from mobiflow.plans.disruptions import stored_disruptions
from mobiflow.plans.weather import build_fct_hourly_weather
from mobiflow.session import configure_session, work_dir
from mobiflow.sources.sinks import replace_table

HOUR = "INTERVAL 1 HOUR"
METRICS = [
    "active_disruptions", "mean_no2", "mean_pct_time_empty", "mean_pct_time_full", "mean_pm25", "precipitation",
    "temperature_2m", "windspeed_10m",
]


def active_by_hour(events: DataFrame, hours: DataFrame) -> DataFrame:
    """Events running in each local hour of ``hours`` (column ``hour_cet``, without gaps).

    An event adds one in its first hour and takes it away after its last, so its
    length costs nothing; a running sum over the hours gives the counts.
    """
    span = hours.agg(F.min("hour_cet").alias("first"), F.max("hour_cet").alias("last"))
    lo, hi = floor_hour("start_ts"), floor_hour(F.col("end_ts") - F.expr("INTERVAL '0.000001' SECOND"))
    inside = events.select(lo.alias("lo"), hi.alias("hi")).where("lo <= hi").join(F.broadcast(span), F.expr("hi >= first and lo <= last"))
    steps = inside.select(F.greatest("lo", "first").alias("hour_cet"), F.lit(1).alias("step")).union(
        inside.select(F.col("hi") + F.expr(HOUR), F.lit(-1))
    )
    steps = steps.groupBy("hour_cet").agg(F.sum("step").alias("step"))
    running = Window.orderBy("hour_cet").rowsBetween(Window.unboundedPreceding, 0)
    return hours.join(steps, "hour_cet", "left").select(
        "hour_cet", F.sum(F.coalesce("step", F.lit(0))).over(running).alias("active_disruptions")
    )


def build_city_hourly_overview(spark: SparkSession, root: str, now: datetime = DATA_NOW) -> DataFrame:
    """One stored row per hour for dashboards, hours without data included; replaced in full."""
    configure_session(spark)
    first, end = ntz(local_to_utc(datetime.combine(FACT_START, time()))), floor_hour(ntz(now)) - F.expr(HOUR)
    hours = spark.range(1).select(F.explode(F.sequence(first, end, F.expr(HOUR))).alias("hour_utc"))
    hours = hours.withColumn("hour_cet", to_local("hour_utc"))
    stations = inputs.station_fact(spark, root).groupBy(F.col("last_reported_hourly_utc").alias("hour_utc")).agg(
        F.count("*").alias("stations"), F.avg("pct_time_empty").alias("mean_pct_time_empty"), F.avg("pct_time_full").alias("mean_pct_time_full")
    )
    weather = build_fct_hourly_weather(spark, root).select(
        F.col("timestamp_utc").alias("hour_utc"), "temperature_2m", "precipitation", "windspeed_10m", "general_weather_condition"
    )
    value = F.when(F.col("unit") == "µg/m³", F.col("value"))
    air = measurements(spark, root).groupBy(floor_hour("timestamp").alias("hour_utc")).agg(
        *[F.avg(F.when(F.col("parameter") == p, value)).alias(f"mean_{p}") for p in ("pm25", "no2")]
    )
    bounds = hours.agg(F.min("hour_cet").alias("a"), F.max("hour_cet").alias("b"))
    local_hours = bounds.select(F.explode(F.sequence("a", "b", F.expr(HOUR))).alias("hour_cet"))
    active = active_by_hour(drop_informational(stored_disruptions(spark, root)), local_hours)
    rows = hours.join(active, "hour_cet", "left")
    for part in (stations, weather, air):
        rows = rows.join(part, "hour_utc", "left")
    table = work_dir(spark, "city_hourly_overview")
    replace_table(
        rows.select(
            "hour_utc", "hour_cet", F.coalesce("stations", F.lit(0)).alias("stations"), "mean_pct_time_empty", "mean_pct_time_full",
            "temperature_2m", "precipitation", "windspeed_10m", "general_weather_condition", "mean_pm25", "mean_no2", "active_disruptions",
        ).coalesce(1),
        table,
    )
    return spark.read.parquet(table)


def correlations(rows: DataFrame, metrics: list[str]) -> DataFrame:
    """Pearson correlation of every two metrics in one pass, each over the rows that have both.

    Null with fewer than two such rows, or if a metric has the same value in all of them.
    """
    found = []
    for i, (a, b) in enumerate(combinations(sorted(metrics), 2)):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x, y = (F.when(both, F.col(c).cast("double")) for c in (a, b))
        varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        value = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        found.append(
            F.struct(
                F.lit(a).alias("metric_a"), F.lit(b).alias("metric_b"), F.count_if(both).alias("hours"),
                F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value))).alias("correlation"),
            ).alias(f"pair_{i}")
        )
    one = rows.agg(*found)
    return one.select(F.explode(F.array(*one.columns)).alias("pair")).select("pair.*")


def city_metric_correlations(spark: SparkSession, root: str) -> DataFrame:
    """How station emptiness, weather, air quality and disruptions move together, hour by hour."""
    return correlations(build_city_hourly_overview(spark, root), METRICS)
