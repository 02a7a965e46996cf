"""Jobs on transit disruptions and the bike stations near the disrupted lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.config import DATA_NOW, FACT_START
from mobiflow.functions.times import date_lit, ntz
from mobiflow.operators.disruptions import drop_informational, flag_disruptions, line_ids, local_now
from mobiflow.operators.lines import disrupted_hours, disruption_effect, line_stops, stations_near_lines
from mobiflow.operators.station_history import dim_station
from mobiflow.plans import inputs
from mobiflow.plans.disruptions import stored_disruptions
from mobiflow.session import checkpoint_root
from mobiflow.sources.tables import read_table

NEAR_M = 300.0


def _located(history: DataFrame) -> DataFrame:
    """Current stations with coordinates."""
    return dim_station(history).where("is_current and not is_deleted and latitude is not null and longitude is not null")


def disruption_line_exposure(spark: SparkSession, root: str, limit_m: float = NEAR_M) -> DataFrame:
    """Per disruption and impacted line, the bike stations near the line's stops and their docks.

    Both counts are null for a line whose stops are unknown.
    """
    stations = _located(inputs.history(spark, root)).select("station_id", "latitude", "longitude", "capacity")
    stops = line_stops(read_table(spark, root, "transit_lines", ["line_id", "stops"]))
    near = stations_near_lines(stops, stations, limit_m).join(stations.select("station_id", "capacity"), "station_id")
    totals = near.groupBy("line_id").agg(F.count("*").alias("n"), F.sum(F.coalesce("capacity", F.lit(0))).alias("docks"))
    known = stops.select("line_id").distinct().join(totals, "line_id", "left").select(
        "line_id", F.coalesce("n", F.lit(0)).alias("stations_near"), F.coalesce("docks", F.lit(0)).alias("capacity_near")
    )
    events = stored_disruptions(spark, root, keep_lines=True).withColumn("line_id", F.explode(line_ids(F.col("impacted"))))
    return events.join(known, "line_id", "left").select(
        "event_id", "line_id", "severity", "start_ts", "end_ts", "stations_near", "capacity_near"
    )


def disruption_effect_on_bikes(spark: SparkSession, root: str, limit_m: float = NEAR_M) -> DataFrame:
    """Per line, how empty nearby stations are during disruptions against the usual level at those hours."""
    checkpoint_root(spark)
    history = inputs.history(spark, root)
    stations = _located(history).select("station_id", "latitude", "longitude")
    stops = line_stops(read_table(spark, root, "transit_lines", ["line_id", "stops"]))
    near = stations_near_lines(stops, stations, limit_m).checkpoint()
    events = flag_disruptions(stored_disruptions(spark, root, keep_lines=True), local_now())
    events = drop_informational(events).where(F.col("duration_category") != "persistent")
    # Only hours that the fact can hold.
    inside = (F.col("end_ts") > date_lit(FACT_START)) & (F.col("start_ts") < ntz(local_now(DATA_NOW)) + F.expr("INTERVAL 1 HOUR"))
    events = events.where(inside).withColumn("line_id", F.explode(line_ids(F.col("impacted"))))
    return disruption_effect(inputs.station_fact(spark, root, hist=history), near, disrupted_hours(events))
