"""Runs of consecutive report times (gaps and islands) per station.

A station may hold a large share of all reports, so no step orders all of a
station's times in one window. Times are first ordered within each station
and day; runs inside a day are found there. A run that reaches the end of a
day may continue into the next day with reports: those boundary pieces (at
most two per station and day) are stitched with a second, small window over
days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def state_per_time(reports: DataFrame, in_state: Column, all_rows: bool) -> DataFrame:
    """Collapse reports to one row per station and report time.

    ``in_state`` is judged per row; a time is in the state when any row
    (``all_rows=False``) or every row (``all_rows=True``) at it is. Collapsing
    first means repeated reports add no work to the ordering that follows.
    """
    agg = F.bool_and(in_state) if all_rows else F.bool_or(in_state)
    return reports.groupBy("station_id", "last_reported").agg(
        agg.alias("in_state"), F.count(F.lit(1)).alias("rows")
    )


def runs(times: DataFrame) -> DataFrame:
    """Maximal runs of consecutive in-state times per station.

    Each run gets ``run_start``, ``run_end``, ``times`` and ``rows``, and
    ``closed`` when another time follows it. Times of unknown state neither end
    nor extend a run; a run that only they follow in its day is left out, unless
    it began the day.
    """
    by_day = Window.partitionBy("station_id", "day")
    so_far = by_day.orderBy("last_reported").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Out-of-state times seen so far in the day: constant along a run.
    t = times.dropna(subset=["station_id", "last_reported"]).withColumn("day", F.to_date("last_reported"))
    t = t.withColumn("brk", F.sum((~F.col("in_state")).cast("int")).over(so_far))
    # One row per run inside a day, and one for all other times of the day in each state.
    pieces = t.groupBy("station_id", "day", "in_state", F.when(F.col("in_state"), F.col("brk")).alias("piece")).agg(
        F.min("last_reported").alias("run_start"),
        F.max("last_reported").alias("run_end"),
        F.count(F.lit(1)).alias("times"),
        F.sum("rows").alias("rows"),
        F.max("brk").alias("brk"),
    ).withColumns({"day_breaks": F.max("brk").over(by_day), "day_end": F.max("run_end").over(by_day)})

    # A run with out-of-state times on both sides in its day is complete. The others are
    # put in order per station, with each day's last times to tell what the next day continues.
    complete = (F.col("brk") > 0) & (F.col("brk") < F.col("day_breaks"))
    pieces = pieces.where("run_end = day_end or (in_state and (brk = 0 or brk < day_breaks))").withColumn(
        "complete_on", F.when(complete, F.col("day"))
    )
    order = Window.partitionBy("station_id", "complete_on").orderBy("run_end")
    continues = F.col("in_state") & (F.col("brk") == 0) & F.coalesce(F.lag("in_state").over(order), F.lit(False))
    linked = pieces.withColumns(
        {"starts": (~continues).cast("int"), "followed": F.col("complete_on").isNotNull() | F.lead("run_end").over(order).isNotNull()}
    ).withColumn("run", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return linked.where("in_state").groupBy("station_id", "complete_on", "run").agg(
        F.min("run_start").alias("run_start"),
        F.max("run_end").alias("run_end"),
        F.sum("times").alias("times"),
        F.sum("rows").alias("rows"),
        F.bool_and("followed").alias("closed"),
    ).drop("complete_on", "run")


def count_changes(times: DataFrame, count: str) -> DataFrame:
    """Each report time but a station's first, with the change of ``count`` since the time before.

    ``times`` has one row per station and report time. Times are compared
    within a day; a day's first time is compared with the last one of the
    station's previous day with reports, of which there is one row per day.
    """
    t = times.withColumn("day", F.to_date("last_reported"))
    in_day = Window.partitionBy("station_id", "day").orderBy("last_reported")
    within = t.select("station_id", "last_reported", count, F.lag(count).over(in_day).alias("before"))
    days = t.groupBy("station_id", "day").agg(
        F.min("last_reported").alias("last_reported"),
        F.min_by(count, "last_reported").alias(count),
        F.max_by(count, "last_reported").alias("closing"),
    )
    by_day = Window.partitionBy("station_id").orderBy("day")
    across = days.select("station_id", "last_reported", count, F.lag("closing").over(by_day).alias("before"))
    compared = within.union(across).where(F.col("before").isNotNull())
    return compared.select("station_id", "last_reported", (F.col(count) - F.col("before")).alias("change"))


def missing_hours(hours: DataFrame, end: Column) -> DataFrame:
    """Maximal runs of hours without data per feed, from its first hour with data to before ``end``.

    ``hours`` has the columns ``feed`` and ``hour``, repeats allowed. Each hour is
    compared with the next one that has data, so hours without are never listed.
    """
    order = Window.partitionBy("feed").orderBy("hour")
    seen = hours.where(F.col("hour") < end).distinct().withColumn("next", F.coalesce(F.lead("hour").over(order), end))
    missing = F.timestamp_diff("HOUR", F.col("hour"), F.col("next")) - 1
    hour = F.expr("INTERVAL 1 HOUR")
    return seen.where(missing > 0).select(
        "feed", (F.col("hour") + hour).alias("gap_start"), (F.col("next") - hour).alias("gap_end"), missing.alias("missing_hours")
    )
