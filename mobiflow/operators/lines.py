"""Transit lines and the bike stations near their stops."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobiflow.config import EARTH_RADIUS_M
from mobiflow.functions.geo import haversine_m
from mobiflow.functions.times import floor_hour
from mobiflow.operators.geo import CELL_MARGIN, NEIGHBOUR_OFFSETS, with_cells


def line_stops(lines: DataFrame) -> DataFrame:
    """The distinct places of each line's stops; stops without coordinates are left out."""
    stops = lines.select("line_id", F.explode("stops").alias("s"))
    return stops.select("line_id", F.col("s.lat").alias("latitude"), F.col("s.lon").alias("longitude")).dropna().distinct()


def stations_near_lines(stops: DataFrame, stations: DataFrame, limit_m: float, radius_m: float = EARTH_RADIUS_M) -> DataFrame:
    """Pairs (line_id, station_id) with a stop of the line at most ``limit_m`` from the station, each once.

    Stops meet only the stations in their own cell of a grid and in the cells around it.
    """
    places = stops.select("latitude").union(stations.select("latitude"))
    top = places.agg(F.max(F.abs("latitude"))).first()[0] or 0.0
    min_cos = max(math.cos(math.radians(min(top, 89.0))), 1e-6)
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in NEIGHBOUR_OFFSETS])
    around = with_cells(stops, limit_m * CELL_MARGIN, min_cos).withColumn("o", F.explode(offsets)).select(
        "line_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
        (F.col("cx") + F.col("o.dx")).alias("cx"), (F.col("cy") + F.col("o.dy")).alias("cy"),
    )
    pairs = around.join(with_cells(stations, limit_m * CELL_MARGIN, min_cos), ["cx", "cy"])
    apart = haversine_m(F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude"), radius_m)
    return pairs.where(apart <= limit_m).select("line_id", "station_id").distinct()


def disrupted_hours(events: DataFrame) -> DataFrame:
    """The local hours in which some event touches a line, each once.

    ``events`` has ``line_id``, ``start_ts`` and ``end_ts``. Events that overlap or follow
    each other are merged before they are spread over hours.
    """
    spans = events.select(
        "line_id", floor_hour("start_ts").alias("lo"), floor_hour(F.col("end_ts") - F.expr("INTERVAL '0.000001' SECOND")).alias("hi")
    ).where(F.col("lo") <= F.col("hi")).distinct()
    order = Window.partitionBy("line_id").orderBy("lo", "hi")
    reached = F.max("hi").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("lo") > reached + F.expr("INTERVAL 1 HOUR"), F.lit(True)).cast("int")
    merged = (
        spans.withColumn("starts", starts).withColumn("run", F.sum("starts").over(order))
        .groupBy("line_id", "run").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    )
    return merged.select("line_id", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_cet"))


def disruption_effect(fact: DataFrame, near: DataFrame, disrupted: DataFrame) -> DataFrame:
    """Per line, how empty nearby stations are in disrupted hours and usually at the same hours of the day.

    A disrupted station-hour counts where the line has other days to compare it with.
    """
    hours = fact.select(
        "station_id", F.col("last_reported_hourly_cet").alias("hour_cet"), F.col("last_reported_hour_cet").alias("of_day"), "pct_time_empty"
    )
    marked = hours.join(near, "station_id").join(disrupted.withColumn("disrupted", F.lit(True)), ["line_id", "hour_cet"], "left")
    is_out = F.col("disrupted").isNotNull()
    per_station = marked.groupBy("line_id", "of_day", "station_id").agg(
        F.count_if(is_out).alias("hours"),
        F.sum(F.when(is_out, F.col("pct_time_empty"))).alias("empty"),
        F.count_if(~is_out).alias("usual_hours"),
        F.sum(F.when(~is_out, F.col("pct_time_empty"))).alias("usual_empty"),
    )
    # A window over the stations near a line, so that the station-hours are not worked out again for the usual level.
    at_hour = Window.partitionBy("line_id", "of_day")
    usual = F.sum("usual_empty").over(at_hour) / F.sum("usual_hours").over(at_hour)
    counted = per_station.withColumn("usual", usual).dropna(subset=["line_id", "of_day", "usual"]).where("hours > 0")
    return counted.groupBy("line_id").agg(
        F.count_distinct("station_id").alias("stations"),
        F.sum("hours").alias("disrupted_hours"),
        (F.sum("empty") / F.sum("hours")).alias("mean_empty_disrupted"),
        (F.sum(F.col("usual") * F.col("hours")) / F.sum("hours")).alias("mean_empty_usual"),
    )
