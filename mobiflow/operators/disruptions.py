"""Transit disruptions: flattening, first-sighting load, flags and the daily fact."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mobiflow.config import DATA_NOW, FACT_START, LOCAL_TZ
from mobiflow.functions.times import date_lit, ntz, parse_local_time, seconds_between

PERIOD_TYPE = "struct<begin:string,end:string>"

LOADED_COLUMNS = [
    "event_id",
    "start_ts",
    "end_ts",
    "cause",
    "severity",
    "title",
    "message",
    "ingestion_date",
    "ingestion_hour",
]

# Duration bands in seconds: under 1 hour short, up to 24 hours medium, up to
# 7 days long, up to 30 days extended, longer (or unknown) persistent.
HOUR_S = 3600
DAY_S = 24 * HOUR_S


def duration_category(seconds: Column) -> Column:
    return (
        F.when(seconds.isNull(), "persistent")
        .when(seconds < HOUR_S, "short")
        .when(seconds <= DAY_S, "medium")
        .when(seconds <= 7 * DAY_S, "long")
        .when(seconds <= 30 * DAY_S, "extended")
        .otherwise("persistent")
    )


def local_now(now: datetime = DATA_NOW, tz: str = LOCAL_TZ) -> datetime:
    """``now`` (UTC wall clock) as wall clock of ``tz``; disruption times are local."""
    from zoneinfo import ZoneInfo

    return now.replace(tzinfo=ZoneInfo("UTC")).astimezone(ZoneInfo(tz)).replace(tzinfo=None)


def event_elements(docs: DataFrame) -> DataFrame:
    """One row per event element of each fetched document, with its list position."""
    return docs.where(F.col("disruptions").isNotNull()).select(
        "file_path",
        "fetched_at",
        F.posexplode("disruptions").alias("pos", "e"),
    )


def flatten_disruptions(docs: DataFrame) -> DataFrame:
    """One candidate row per event and application period.

    A missing period list gives one candidate with NULL times; an empty list
    gives none. Period texts are local times in compact or ISO form; anything
    else gives NULL.
    """
    periods = F.coalesce(F.col("e.applicationPeriods"), F.array(F.lit(None).cast(PERIOD_TYPE)))
    cand = event_elements(docs).select(
        "file_path",
        "fetched_at",
        "pos",
        F.posexplode(periods).alias("ppos", "p"),
        F.col("e.id").alias("event_id"),
        F.col("e.cause").alias("cause"),
        F.col("e.severity").alias("severity"),
        F.col("e.title").alias("title"),
        F.col("e.message").alias("message"),
        F.col("e.impactedObjects").alias("impacted"),
    )
    return cand.select(
        "file_path",
        "fetched_at",
        "pos",
        "ppos",
        "event_id",
        parse_local_time(F.col("p.begin")).alias("start_ts"),
        parse_local_time(F.col("p.end")).alias("end_ts"),
        "cause",
        "severity",
        "title",
        "message",
        "impacted",
    )


def first_sightings(candidates: DataFrame, keep_lines: bool = False) -> DataFrame:
    """Each event's first candidate by fetch time, file, list and period position.

    Later edits of an event are ignored. ``min_by`` aggregates partially on
    each executor before the shuffle, so events seen in every fetch stay cheap.
    """
    payload = ["fetched_at", "start_ts", "end_ts", "cause", "severity", "title", "message"]
    if keep_lines:
        payload.append("impacted")
    first = candidates.where(F.col("event_id").isNotNull()).groupBy("event_id").agg(
        F.min_by(F.struct(*payload), F.struct("fetched_at", "file_path", "pos", "ppos")).alias("f")
    )
    cols = [
        "event_id",
        F.col("f.start_ts").alias("start_ts"),
        F.col("f.end_ts").alias("end_ts"),
        F.col("f.cause").alias("cause"),
        F.col("f.severity").alias("severity"),
        F.col("f.title").alias("title"),
        F.col("f.message").alias("message"),
        F.to_date(F.col("f.fetched_at")).alias("ingestion_date"),
        F.hour(F.col("f.fetched_at")).alias("ingestion_hour"),
    ]
    if keep_lines:
        cols.append(F.col("f.impacted").alias("impacted"))
    return first.select(*cols)


def unseen_events(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Insert-only load: rows whose event id is not stored yet."""
    return batch.join(existing.select("event_id"), "event_id", "left_anti")


def flag_disruptions(events: DataFrame, now_local: datetime) -> DataFrame:
    """Duration, duration band, and active/planned flags at ``now_local``."""
    secs = seconds_between("start_ts", "end_ts")
    now = ntz(now_local)
    return events.withColumns(
        {
            "disruption_duration": F.col("end_ts") - F.col("start_ts"),
            "duration_seconds": secs,
            "duration_category": duration_category(secs),
            "is_active": F.coalesce(F.col("end_ts") > now, F.lit(False)),
            "is_planned": F.coalesce(F.col("start_ts") > now, F.lit(False)),
        }
    )


def drop_informational(events: DataFrame) -> DataFrame:
    """Keep events whose cause or severity is a known value other than INFORMATION."""
    def real(c: str) -> Column:
        return F.col(c).isNotNull() & (F.col(c) != "INFORMATION")

    return events.where(real("cause") | real("severity"))


def daily_counters() -> dict[str, Column]:
    """Daily counters: name -> predicate on a flagged event."""
    return {
        "num_active_disruptions": F.lit(True),
        "num_planned_disruptions": F.col("is_planned"),
        "num_short_disruptions": F.col("duration_category") == "short",
        "num_medium_disruptions": F.col("duration_category") == "medium",
        "num_long_disruptions": F.col("duration_category") == "long",
        "num_extended_disruptions": F.col("duration_category") == "extended",
        "num_persistent_disruptions": F.col("duration_category") == "persistent",
        "num_construction_disruptions": F.col("cause") == "TRAVAUX",
        "num_incident_disruptions": F.col("cause").isin("PERTURBATION", "INFORMATION"),
        "num_blocking_disruptions": F.col("severity") == "BLOQUANTE",
        "num_delayed_disruptions": F.col("severity").isin("PERTURBEE", "INFORMATION"),
    }


DAILY_COUNTER_NAMES = [
    "num_active_disruptions",
    "num_planned_disruptions",
    "num_short_disruptions",
    "num_medium_disruptions",
    "num_long_disruptions",
    "num_extended_disruptions",
    "num_persistent_disruptions",
    "num_construction_disruptions",
    "num_incident_disruptions",
    "num_blocking_disruptions",
    "num_delayed_disruptions",
]

DAILY_FACT_COLUMNS = [
    "date_cet",
    "num_active_disruptions",
    "num_planned_disruptions",
    "median_disruption_duration",
    "num_short_disruptions",
    "num_medium_disruptions",
    "num_long_disruptions",
    "num_extended_disruptions",
    "num_persistent_disruptions",
    "num_construction_disruptions",
    "num_incident_disruptions",
    "num_blocking_disruptions",
    "num_delayed_disruptions",
]


def calendar_days(spark, first_day: date, last_day: date) -> DataFrame:
    n = (last_day - first_day).days + 1
    return spark.range(n).select(F.date_add(date_lit(first_day), F.col("id").cast("int")).alias("date_cet"))


def daily_disruption_fact(flagged: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Per calendar day, distinct-event counts and the median duration.

    An event counts on every day from its start date to its end date. Rather
    than exploding every event over all its days, each event adds +1 on its
    first (clipped) day and -1 after its last; a running sum over the bounded
    calendar gives the counts, so cost grows with events plus days, not with
    event length. The median needs the day's distinct durations, but only for
    non-persistent events, which span at most 31 days.
    """
    spark = flagged.sparkSession
    first, last = date_lit(first_day), date_lit(last_day)
    ev = flagged.where(F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull()).select(
        "*",
        F.greatest(F.to_date("start_ts"), first).alias("lo"),
        F.least(F.to_date("end_ts"), last).alias("hi"),
    ).where(F.col("lo") <= F.col("hi"))

    counters = daily_counters()
    names = list(counters)
    flags = [F.when(counters[n], 1).otherwise(0).alias(n) for n in names]
    plus = ev.select(F.col("lo").alias("date_cet"), *flags)
    minus = ev.select(
        F.date_add("hi", 1).alias("date_cet"),
        *[(-F.when(counters[n], 1).otherwise(0)).alias(n) for n in names],
    )
    deltas = plus.unionByName(minus).groupBy("date_cet").agg(*[F.sum(n).alias(n) for n in names])

    days = calendar_days(spark, first_day, last_day)
    running = Window.orderBy("date_cet").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = days.join(deltas, "date_cet", "left").select(
        "date_cet",
        *[F.sum(F.coalesce(F.col(n), F.lit(0))).over(running).cast("long").alias(n) for n in names],
    )

    bounded = ev.where(F.col("duration_category") != "persistent")
    per_day = bounded.select(
        F.explode(F.sequence("lo", "hi")).alias("date_cet"), "disruption_duration"
    ).distinct()
    medians = per_day.groupBy("date_cet").agg(
        F.median("disruption_duration").alias("median_disruption_duration")
    )
    return counts.join(medians, "date_cet", "left").select(*DAILY_FACT_COLUMNS)


def line_ids(impacted: Column) -> Column:
    """Distinct non-null line ids of an event's impacted objects."""
    ids = F.transform(impacted, lambda o: o["ptObject"]["line"]["id"])
    return F.array_distinct(F.filter(ids, lambda x: x.isNotNull()))


def default_fact_days(now: datetime = DATA_NOW, start: date = FACT_START) -> tuple[date, date]:
    """The daily fact runs from the cutoff to the calendar's end (31 December, now's year + 3)."""
    return start, date(now.year + 3, 12, 31)

