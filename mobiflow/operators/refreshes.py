"""What a schedule of refreshes leaves in the hourly station table, and which hours it left stale.

A refresh sees the rows loaded before its time and recomputes the station-hours from
``lookback`` before the newest stored hour on. Reports that arrive later for older hours
never reach the table. Each report therefore counts for a known span of refreshes, so one
pass over the reports gives the table that all refreshes together leave.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mobiflow.config import LOOKBACK
from mobiflow.functions.times import floor_hour, ntz
from mobiflow.operators.stations import hourly_aggregates

PARTITION = ["ingestion_date", "ingestion_hour"]
STATION_HOUR = ["station_id", "last_reported_hourly_utc"]
ALWAYS = datetime(1000, 1, 1)


def _passed(times: list[datetime], moment: Column) -> Column:
    """How many of ``times`` are not after ``moment``."""
    return reduce(add, [F.when(ntz(t) <= moment, 1).otherwise(0) for t in times])


def loaded_hours(reports: DataFrame) -> DataFrame:
    """The UTC hours that each load run of an arrival hour has reports of; null for rows without a station."""
    hour = F.when(F.col("station_id").isNotNull(), floor_hour("last_reported"))
    return reports.select(*PARTITION, "loaded_at", hour.alias("last_reported_hourly_utc")).distinct()


def load_runs(hours: DataFrame) -> DataFrame:
    """Each load run of an arrival hour, with its newest station-hour and the run that replaced it."""
    newest = F.max("last_reported_hourly_utc").alias("newest_hour")
    later = Window.partitionBy(*PARTITION).orderBy("loaded_at")
    runs = hours.dropna(subset=[*PARTITION, "loaded_at"]).groupBy(*PARTITION, "loaded_at").agg(newest)
    return runs.withColumn("replaced_at", F.lead("loaded_at").over(later))


def run_spans(runs: DataFrame, times: list[datetime]) -> DataFrame:
    """The ``first`` and ``last`` of ``times``, numbered from 0, that see each load run and none that replaced it."""
    replaced = F.when(F.col("replaced_at").isNull(), len(times)).otherwise(_passed(times, F.col("replaced_at")))
    return runs.select(
        *PARTITION,
        "loaded_at",
        _passed(times, F.col("loaded_at")).alias("first"),
        (replaced - 1).alias("last"),
        F.col("replaced_at").isNull().alias("is_current"),
    )


def recomputed_from(runs: DataFrame, refreshes: list[datetime], lookback: timedelta = LOOKBACK) -> list[datetime]:
    """The hour from which each refresh recomputes; one value per refresh reaches the driver."""
    newest = [
        F.max(F.when((F.col("loaded_at") < ntz(t)) & ~F.coalesce(F.col("replaced_at") < ntz(t), F.lit(False)), F.col("newest_hour")))
        for t in refreshes[:-1]
    ]
    starts = [ALWAYS]
    for hour in runs.agg(F.lit(0), *newest).first()[1:]:
        starts.append(starts[-1] if hour is None else max(starts[-1], hour - lookback))
    return starts


def with_refreshes(reports: DataFrame, refreshes: list[datetime], lookback: timedelta = LOOKBACK) -> DataFrame:
    """Reports of stations with the refreshes, numbered from 0, that they count for.

    ``first_refresh`` and ``last_refresh`` bound them, none if the last is smaller;
    ``hour_refresh`` is the last one to recompute the report's hour, and ``is_current``
    tells whether no later load run replaced the report. Load runs and hours are compared
    with the refreshes once each and then broadcast: there are few of them, however many
    stations report.
    """
    hours = loaded_hours(reports).checkpoint()
    runs = load_runs(hours).checkpoint()
    starts = recomputed_from(runs, refreshes, lookback)
    spans = run_spans(runs, refreshes).withColumnsRenamed({"first": "first_refresh", "last": "last_seen"})
    hour = F.col("last_reported_hourly_utc")
    numbered = hours.select(hour).distinct().select(hour, (_passed(starts, hour) - 1).alias("hour_refresh"))
    return (
        reports.where(F.col("station_id").isNotNull())
        .join(F.broadcast(spans), [*PARTITION, "loaded_at"])
        .withColumn("last_reported_hourly_utc", floor_hour("last_reported"))
        .join(F.broadcast(numbered), "last_reported_hourly_utc", "left")
        .withColumn("hour_refresh", F.coalesce("hour_refresh", F.lit(-1)))
        .withColumn("last_refresh", F.least("last_seen", "hour_refresh"))
        .drop("last_seen")
    )


def hours_by_refresh(flagged: DataFrame) -> DataFrame:
    """The hourly rollup, apart by the last refresh that reports count for and whether they count at all.

    ``differs`` tells whether some of these reports are missing from the table or there
    wrongly, and ``reported`` whether some are current.
    """
    counted, current = F.col("first_refresh") <= F.col("last_refresh"), F.col("is_current")
    at_end = F.col("last_refresh") == F.col("hour_refresh")
    return flagged.groupBy(*STATION_HOUR, "last_refresh", counted.alias("counted")).agg(
        *hourly_aggregates(F.lit(1).cast("long")),
        F.bool_or(current != (counted & at_end)).alias("differs"),
        F.bool_or(current).alias("reported"),
    )


def last_refreshed(hours: DataFrame) -> DataFrame:
    """Of the rollup by refresh, each station-hour as last recomputed with reports."""
    values = [c for c in hours.columns if c not in (*STATION_HOUR, "last_refresh", "counted", "differs", "reported")]
    latest = [F.max_by(c, "last_refresh").alias(c) for c in values]
    return hours.where("counted").groupBy(*STATION_HOUR).agg(*latest)


def hourly_as_refreshed(flagged: DataFrame) -> DataFrame:
    """The hourly rollup as the refreshes leave it."""
    return last_refreshed(hours_by_refresh(flagged))


def stale_station_hours(hours: DataFrame) -> DataFrame:
    """Of the rollup by refresh, station-hours whose reports arrived, or were replaced, after their last refresh."""
    groups = hours.groupBy(*STATION_HOUR).agg(F.bool_or("differs").alias("differs"), F.bool_or("reported").alias("reported"))
    return groups.where("differs or not reported").select(*STATION_HOUR)
