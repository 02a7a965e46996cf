"""How long each station was closed, empty, full or usable, in real time."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mobiflow.config import LOCAL_TZ
from mobiflow.functions.times import date_lit, epoch_seconds, from_epoch_seconds, hour_start, ntz, to_local, to_utc

STATES = ("closed", "empty", "full", "usable")


def station_states(reports: DataFrame) -> DataFrame:
    """One state per station and second with reports (``at``, seconds since 1970).

    Closed if any report there is not installed or not renting; else empty if all
    count 0 bikes; else full if all count 0 docks; else usable. An unknown count is not 0.
    """

    def none_left(count: str) -> Column:
        return F.bool_and(F.coalesce(F.col(count) == 0, F.lit(False)))

    closed = F.coalesce(F.bool_or(~F.col("is_installed") | ~F.col("is_renting")), F.lit(False))
    state = (
        F.when(closed, "closed")
        .when(none_left("num_bikes_available"), "empty")
        .when(none_left("num_docks_available"), "full")
        .otherwise("usable")
    )
    return reports.groupBy("station_id", epoch_seconds("last_reported").alias("at")).agg(state.alias("state"))


def seconds_in_states(states: DataFrame, first_day: date, now: datetime, tz: str = LOCAL_TZ) -> DataFrame:
    """Seconds in each state per station and local day, from ``first_day`` to the day of ``now``.

    A state lasts until the station's next report, the last one until ``now``. Reports are
    ordered within a day only; what a day starts with comes from the last earlier day
    with reports, of which there is one row per day. Days without reports are included,
    and a day has as many seconds as its clock changes leave it.
    """
    until = epoch_seconds(ntz(now))

    def midnight(day: Column) -> Column:
        return F.least(epoch_seconds(to_utc(hour_start(day, F.lit(0)), tz)), until)

    day = F.col("date_cet")
    opens, closes = midnight(day), midnight(F.date_add(day, 1))
    in_day = Window.partitionBy("station_id", "date_cet").orderBy("at")
    pieces = (
        states.where(F.col("at") <= until)
        .withColumn("date_cet", F.to_date(to_local(from_epoch_seconds("at"), tz)))
        .withColumn("seconds", F.coalesce(F.lead("at").over(in_day), closes) - F.col("at"))
    )
    reported = pieces.groupBy("station_id", "date_cet").agg(
        F.min("at").alias("first_at"),
        F.max_by("state", "at").alias("closing"),
        *[F.sum(F.when(F.col("state") == s, F.col("seconds")).otherwise(0)).alias(s) for s in STATES],
    )
    last_day = F.to_date(to_local(ntz(now), tz))
    every_day = reported.groupBy("station_id").agg(F.min("date_cet").alias("first")).select(
        "station_id", F.explode(F.sequence(F.greatest("first", date_lit(first_day)), last_day)).alias("date_cet")
    )
    before = Window.partitionBy("station_id").orderBy("date_cet").rowsBetween(Window.unboundedPreceding, -1)
    days = reported.join(every_day, ["station_id", "date_cet"], "full").withColumns(
        {"carried": F.last("closing", ignorenulls=True).over(before), "waiting": F.coalesce("first_at", closes) - opens}
    )

    def total(state: str) -> Column:
        rest = F.when(F.col("carried") == state, F.col("waiting")).otherwise(0)
        return (F.coalesce(state, F.lit(0)) + rest).cast("long").alias(f"seconds_{state}")

    return days.where(day >= date_lit(first_day)).select("station_id", "date_cet", *map(total, STATES))
