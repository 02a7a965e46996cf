"""What was known about a station before an hour began."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobiflow.functions.times import floor_hour
from mobiflow.operators.stations import without_epoch

HOUR = "last_reported_hourly_utc"


def newest_known_report(hours: DataFrame, reports: DataFrame) -> DataFrame:
    """Add ``known_bikes`` and ``known_age_minutes`` to station-hours (``station_id``, hour).

    They come from the newest of the station's reports loaded before the hour began, of any
    load run. Reports are first reduced to the newest one per station and hour of loading;
    a running maximum over these hours then gives each station-hour its report, so the
    ordering holds one row per hour however often a station reports.
    """
    order = ["last_reported", "loaded_at", "num_bikes_available", "num_docks_available", "is_installed", "is_renting"]
    usable_from = floor_hour("loaded_at") + F.expr("INTERVAL 1 HOUR")
    loaded = without_epoch(reports).groupBy("station_id", usable_from.alias(HOUR)).agg(F.max(F.struct(*order)).alias("report"))
    wanted = hours.select("station_id", HOUR, F.lit(True).alias("wanted"))
    so_far = Window.partitionBy("station_id").orderBy(HOUR).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = (
        wanted.unionByName(loaded, allowMissingColumns=True)
        .withColumn("known", F.max("report").over(so_far))
        .where("wanted")
    )
    age = F.timestamp_diff("MICROSECOND", F.col("known.last_reported"), F.col(HOUR))
    found = known.select(
        "station_id",
        HOUR,
        F.col("known.num_bikes_available").alias("known_bikes"),
        F.floor(age / 60_000_000).cast("long").alias("known_age_minutes"),
    )
    return hours.join(found, ["station_id", HOUR], "left")
