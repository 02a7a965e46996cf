"""Publishing station-status snapshots to the status topic, live or replayed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mobiflow.config import LOCAL_TZ
from mobiflow.functions.times import epoch_seconds, to_local

# Landed status files are named after the poll time, e.g. status_2025-09-20T00:00:05Z.json,
# under a folder named after the bike-share system.
POLL_TIME_PATTERN = r"status_(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})Z"
SYSTEM_PATTERN = r"^[^/]+/([^/]+)/"


def poll_time(path: Column) -> Column:
    def part(i: int) -> Column:
        return F.regexp_extract(path, POLL_TIME_PATTERN, i).cast("int")

    return F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6))


def _flag(c: str) -> Column:
    return F.when(F.col(c), F.lit(1)).otherwise(F.lit(0))


def snapshot_payloads(reports: DataFrame) -> DataFrame:
    """One status snapshot per landed poll file, rebuilt as the provider's payload."""
    station = F.struct(
        F.col("station_id"),
        F.col("num_bikes_available"),
        F.col("num_docks_available"),
        _flag("is_installed").alias("is_installed"),
        _flag("is_renting").alias("is_renting"),
        F.when(F.col("is_returning").isNotNull(), _flag("is_returning")).alias("is_returning"),
        epoch_seconds("last_reported").alias("last_reported"),
    )
    return reports.groupBy("file_path").agg(F.collect_list(station).alias("stations")).select(
        "file_path",
        poll_time(F.col("file_path")).alias("polled_at"),
        F.regexp_extract("file_path", SYSTEM_PATTERN, 1).alias("system_id"),
        F.struct(F.struct(F.col("stations").alias("stations")).alias("data")).alias("payload"),
    )


def _iso_with_offset(utc: Column, tz: str) -> tuple[Column, Column]:
    local = to_local(utc, tz)
    offset_min = (F.timestamp_diff("MINUTE", utc, local)).cast("int")
    sign = F.when(offset_min < 0, "-").otherwise("+")
    hh = F.lpad((F.abs(offset_min) / 60).cast("int").cast("string"), 2, "0")
    mm = F.lpad((F.abs(offset_min) % 60).cast("string"), 2, "0")
    fmt = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    return (
        F.concat(F.date_format(utc, fmt), F.lit("+00:00")),
        F.concat(F.date_format(local, fmt), sign, hh, F.lit(":"), mm),
    )


def envelopes(payloads: DataFrame, sent_at: str, city: Column, tz: str = LOCAL_TZ) -> DataFrame:
    """Wrap each payload with UTC time, local time and city, as a JSON message value."""
    utc_text, local_text = _iso_with_offset(F.col(sent_at), tz)
    value = F.to_json(
        F.struct(
            utc_text.alias("timestamp_utc"),
            local_text.alias("timestamp_cet_cest"),
            city.alias("city"),
            F.col("payload"),
        )
    )
    return payloads.select(
        F.col(sent_at).alias("sent_at"), F.lit(None).cast("string").alias("key"), value.alias("value")
    )


def publish(messages: DataFrame, sink: str, bootstrap_servers: str | None = None, topic: str | None = None) -> None:
    """Write messages to the status topic, or as compressed JSON lines to a folder when no broker is given."""
    if bootstrap_servers:
        (
            messages.select("key", "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .save()
        )
    else:
        messages.write.mode("append").option("compression", "gzip").json(sink)


def replay_steps(payloads: DataFrame, step: timedelta = timedelta(minutes=15)) -> DataFrame:
    """For every ``step`` of each system's polled span, the latest snapshot at or before it.

    The steps of ``[first poll, last poll)`` are generated per system; an
    ordered window per system carries the last poll forward (an as-of
    lookup), so no step is paired with more than one snapshot.
    """
    spans = (
        payloads.groupBy("system_id")
        .agg(F.min("polled_at").alias("lo"), F.max("polled_at").alias("hi"))
        .where(F.col("hi") > F.col("lo"))
    )
    secs = int(step.total_seconds())
    steps = spans.select(
        "system_id",
        F.explode(
            F.sequence(
                F.col("lo"),
                F.col("hi") - F.expr("INTERVAL 1 MICROSECOND"),
                F.expr(f"INTERVAL {secs} SECONDS"),
            )
        ).alias("t"),
    )
    events = payloads.select("system_id", F.col("polled_at").alias("t"), "file_path", F.lit(0).alias("kind")).unionByName(
        steps.select("system_id", "t", F.lit(None).cast("string").alias("file_path"), F.lit(1).alias("kind"))
    )
    w = Window.partitionBy("system_id").orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        events.withColumn("source_file", F.last("file_path", ignorenulls=True).over(w))
        .where(F.col("kind") == 1)
        .select("system_id", F.col("t").alias("step_at"), "source_file")
    )


def replay(payloads: DataFrame, step: timedelta = timedelta(minutes=15), tz: str = LOCAL_TZ) -> DataFrame:
    """Envelopes republishing the snapshot in force at each step."""
    chosen = replay_steps(payloads, step).join(
        payloads.select(F.col("file_path").alias("source_file"), "payload"), "source_file"
    )
    return envelopes(chosen, "step_at", F.col("system_id"), tz)


def replay_requests(spark, start, end, step: timedelta = timedelta(minutes=15)) -> DataFrame:
    """One request per ``step`` of ``[start, end)``: the snapshot time as key and request."""
    n = int((end - start) / step)
    secs = int(step.total_seconds())
    first = F.lit(start).cast("timestamp_ntz")
    t = first + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (F.col("id") * secs).cast("decimal(18,6)"))
    return spark.range(n).select(
        F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss").alias("key"),
        F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss").alias("request"),
        t.alias("step_at"),
    )


def replay_with_fetcher(
    spark,
    start,
    end,
    fetcher,
    partitions: int,
    city: str,
    step: timedelta = timedelta(minutes=15),
    tz: str = LOCAL_TZ,
    attempts: int = 5,
) -> DataFrame:
    """Fetch the provider's snapshot for every step of ``[start, end)`` and wrap each as an envelope.

    ``fetcher(step_text)`` returns the snapshot payload as JSON text; failed
    steps are dropped from the envelopes and keep their error in the fetch
    result.
    """
    from mobiflow.sources.fetch import fetch_per_key

    reqs = replay_requests(spark, start, end, step)
    fetched = fetch_per_key(reqs, fetcher, partitions, attempts=attempts).where(F.col("body").isNotNull())
    payload_type = "struct<data:struct<stations:array<struct<station_id:string,num_bikes_available:int,num_docks_available:int,is_installed:int,is_renting:int,is_returning:int,last_reported:bigint>>>>"
    joined = fetched.join(reqs.select("key", "step_at"), "key").select(
        "step_at", F.from_json("body", payload_type).alias("payload")
    )
    return envelopes(joined, "step_at", F.lit(city), tz)
