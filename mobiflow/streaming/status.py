"""Streaming jobs on the status topic and the raw status table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mobiflow.config import LOOKBACK
from mobiflow.functions.times import floor_hour, utc_now
from mobiflow.operators.station_history import attach_capacity
from mobiflow.operators.stations import flag_reports
from mobiflow.operators.status_feed import flatten_station_status
from mobiflow.sources.sinks import overwrite_partitions, path_exists, upsert_by_key

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_timestamp", T.TimestampNTZType()),
        T.StructField("value", T.StringType()),
        T.StructField("arrival_date", T.DateType()),
        T.StructField("arrival_hour", T.IntegerType()),
    ]
)


def _landing_rows(messages: DataFrame) -> DataFrame:
    return messages.select(
        "kafka_partition",
        "kafka_offset",
        "kafka_timestamp",
        "value",
        F.to_date("kafka_timestamp").alias("arrival_date"),
        F.hour("kafka_timestamp").alias("arrival_hour"),
    )


def land_messages(messages: DataFrame, landing: str, checkpoint: str, available_now: bool = True, max_files: int | None = None):
    """Land every message unchanged, one JSON document per line, by UTC arrival date and hour.

    The file sink commits output and source offsets together through the
    checkpoint, so a restart resumes after the last committed batch and lands
    no message twice. With ``available_now`` the query drains what is
    available, in batches, then stops.
    """
    writer = (
        _landing_rows(messages)
        .writeStream.format("json")
        .option("checkpointLocation", checkpoint)
        .partitionBy("arrival_date", "arrival_hour")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(landing)


def read_landed(spark: SparkSession, landing: str) -> DataFrame:
    """The landed messages, read back with their arrival partition."""
    return spark.read.schema(LANDED_SCHEMA).json(landing).select(
        "arrival_date", "arrival_hour", "kafka_partition", "kafka_offset", "value"
    )


def raw_status_stream(messages: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Flatten each message to station rows and append them to the raw status table, exactly once."""
    spark = messages.sparkSession
    rows = flatten_station_status(messages, utc_now(spark))
    writer = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("ingestion_date", "ingestion_hour")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(table)


# Partial sums per station and UTC hour; merging two partial rows adds them.
PARTIAL_COLUMNS = {
    "n_rows": "sum",
    "sum_bikes": "sum",
    "n_bikes": "sum",
    "sum_docks": "sum",
    "n_docks": "sum",
    "sum_maint": "sum",
    "n_maint": "sum",
    "n_full": "sum",
    "n_empty": "sum",
    "is_installed": "bool_or",
    "is_renting": "bool_or",
    "is_returning": "bool_or",
    "capacity": "max",
}

HOURLY_STREAM_COLUMNS = [
    "station_id",
    "last_reported_hourly_utc",
    "capacity",
    "is_installed",
    "is_renting",
    "is_returning",
    "avg_num_bikes_available",
    "avg_num_docks_available",
    "avg_num_bikes_in_maintenance",
    "pct_time_full",
    "pct_time_empty",
    "report_count",
]


def hourly_partials(flagged: DataFrame, *apart: str) -> DataFrame:
    """Sums and counts behind the hourly rollup, kept apart by the columns ``apart``; they can be merged."""

    def s(c):
        return F.sum(c).cast("long")

    def n(c):
        return F.count(c)

    return flagged.groupBy("station_id", floor_hour("last_reported").alias("last_reported_hourly_utc"), *apart).agg(
        F.count(F.lit(1)).alias("n_rows"),
        s("num_bikes_available").alias("sum_bikes"),
        n("num_bikes_available").alias("n_bikes"),
        s("num_docks_available").alias("sum_docks"),
        n("num_docks_available").alias("n_docks"),
        s("num_bikes_in_maintenance").alias("sum_maint"),
        n("num_bikes_in_maintenance").alias("n_maint"),
        F.count_if("is_full").alias("n_full"),
        F.count_if("is_empty").alias("n_empty"),
        F.bool_or("is_installed").alias("is_installed"),
        F.bool_or("is_renting").alias("is_renting"),
        F.bool_or("is_returning").alias("is_returning"),
        F.max("station_capacity").alias("capacity"),
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    aggs = {
        "sum": lambda c: F.sum(c),
        "bool_or": lambda c: F.bool_or(c),
        "max": lambda c: F.max(c),
    }
    return partials.groupBy("station_id", "last_reported_hourly_utc").agg(
        *[aggs[how](c).alias(c) for c, how in PARTIAL_COLUMNS.items()]
    )


def finish_hourly(merged: DataFrame) -> DataFrame:
    """Means and shares from merged partial sums."""
    def mean(total, count):
        return F.when(F.col(count) > 0, F.col(total) / F.col(count))

    return merged.select(
        "station_id",
        "last_reported_hourly_utc",
        F.col("capacity").cast("int").alias("capacity"),
        "is_installed",
        "is_renting",
        "is_returning",
        mean("sum_bikes", "n_bikes").alias("avg_num_bikes_available"),
        mean("sum_docks", "n_docks").alias("avg_num_docks_available"),
        mean("sum_maint", "n_maint").alias("avg_num_bikes_in_maintenance"),
        (F.col("n_full") / F.col("n_rows")).alias("pct_time_full"),
        (F.col("n_empty") / F.col("n_rows")).alias("pct_time_empty"),
        F.col("n_rows").cast("long").alias("report_count"),
    )


class HourlyStatusUpdater:
    """``foreachBatch`` handler keeping per-station UTC-hour aggregates up to date.

    Each micro-batch may hold several load runs (distinct ``loaded_at``).
    Load runs are applied in ``loaded_at`` order with these rules:

    * rows of an ingestion partition already seen in an earlier run (a
      reload) are ignored, and rows without a station are dropped;
    * a run's watermark is the newest report time of all earlier runs minus
      ``lateness``; older rows are dropped (the first run has none).

    The rules are per load run, not per micro-batch, so the result is the same
    however the runs are split into batches. They are judged on one row per
    load run and ingestion hour, few enough to broadcast however many stations
    report, so that a batch is read twice and its rows are not shuffled for it.

    State lives in three tables under ``state_root``, all written per batch id
    so that a replayed batch overwrites its own output: the load runs with
    their partitions and newest report times, the accepted partial sums
    partitioned by UTC date, and the result table. A station-hour touched by a
    batch is recomputed from all partial sums with batch id up to the current
    one and upserted, so replaying a batch never double counts.
    """

    def __init__(self, history: DataFrame, state_root: str, lateness: timedelta = LOOKBACK):
        self.history = history
        self.root = state_root.rstrip("/")
        self.lateness = lateness
        self.runs_path = f"{self.root}/runs"
        self.partials_path = f"{self.root}/partials"
        self.result_path = f"{self.root}/result"
        self.staging = f"{self.root}/staging"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        loads = batch.groupBy("loaded_at", "ingestion_date", "ingestion_hour").agg(
            F.max("last_reported").alias("max_reported")
        ).withColumn("batch_id", F.lit(batch_id))
        overwrite_partitions(loads, self.runs_path, ["batch_id"])
        # A load run may span micro-batches, so it is judged over all batches so far.
        loads = spark.read.schema(loads.schema).parquet(self.runs_path).where(F.col("batch_id") <= batch_id)
        rows = (
            batch.where(F.col("station_id").isNotNull() & F.col("last_reported").isNotNull())
            .join(F.broadcast(self._first_runs(loads)), ["ingestion_date", "ingestion_hour", "loaded_at"])
            .where(F.col("watermark").isNull() | (F.col("last_reported") >= F.col("watermark")))
        )

        partials = hourly_partials(flag_reports(attach_capacity(rows, self.history))).withColumns(
            {"hour_date": F.to_date("last_reported_hourly_utc"), "batch_id": F.lit(batch_id)}
        )
        overwrite_partitions(partials, self.partials_path, ["hour_date", "batch_id"])
        if not path_exists(spark, self.partials_path):
            return

        stored = spark.read.parquet(self.partials_path)
        changed = stored.where(F.col("batch_id") == batch_id)
        if path_exists(spark, self.result_path):
            keys = ["station_id", "last_reported_hourly_utc", "hour_date"]
            earlier = stored.where(F.col("batch_id") < batch_id).join(changed.select("hour_date").distinct(), "hour_date", "left_semi")
            changed = merge_partials(changed.unionByName(earlier.join(changed.select(*keys), keys, "left_semi")))
        result = finish_hourly(changed).withColumn("hour_date", F.to_date("last_reported_hourly_utc"))
        upsert_by_key(spark, result, self.result_path, ["station_id", "last_reported_hourly_utc"], ["hour_date"], self.staging)

    def _first_runs(self, loads: DataFrame) -> DataFrame:
        """Each ingestion partition's first load run, with the watermark of that run."""
        earlier_runs = Window.orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1)
        lateness = F.expr(f"INTERVAL {int(self.lateness.total_seconds())} SECONDS")
        marks = loads.groupBy("loaded_at").agg(F.max("max_reported").alias("newest")).select(
            "loaded_at", (F.max("newest").over(earlier_runs) - lateness).alias("watermark")
        )
        firsts = loads.groupBy("ingestion_date", "ingestion_hour").agg(F.min("loaded_at").alias("loaded_at"))
        return firsts.join(marks, "loaded_at")

    def result(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.result_path).select(*HOURLY_STREAM_COLUMNS)


def hourly_status_stream(reports: DataFrame, updater: HourlyStatusUpdater, checkpoint: str, available_now: bool = True):
    """Start the streaming hourly rollup over a stream of raw status rows."""
    writer = reports.writeStream.foreachBatch(updater).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()
