"""Streaming loads keyed by an id: first sightings of disruptions, first value per sensor and hour.

Both keep the earliest candidate per key in Spark's state store (a streaming
aggregation in update mode) and upsert the changed keys into a Parquet table
after each micro-batch. Replaying a batch writes the same values again, and
the checkpoint restores the state after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.operators.air_quality import flatten_air_quality
from mobiflow.operators.disruptions import LOADED_COLUMNS, flatten_disruptions
from mobiflow.sources.sinks import upsert_by_key

KEY_BUCKETS = 16


def key_bucket(col: str, buckets: int = KEY_BUCKETS) -> F.Column:
    """A stable partition for a key, so an upserted key never changes partition."""
    return F.pmod(F.xxhash64(col), F.lit(buckets)).cast("int")


class KeyedUpsert:
    """``foreachBatch`` handler upserting a micro-batch of changed keys into a table."""

    def __init__(self, table: str, keys: list[str], partition_by: list[str], staging: str):
        self.table, self.keys, self.partition_by, self.staging = table, keys, partition_by, staging

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(batch.sparkSession, batch, self.table, self.keys, self.partition_by, self.staging)


def first_sighting_updates(docs: DataFrame) -> DataFrame:
    """Per event id, the earliest candidate so far (fetch time, file, list and period position)."""
    cand = flatten_disruptions(docs).where(F.col("event_id").isNotNull())
    payload = ["fetched_at", "start_ts", "end_ts", "cause", "severity", "title", "message"]
    first = cand.groupBy("event_id").agg(
        F.min_by(F.struct(*payload), F.struct("fetched_at", "file_path", "pos", "ppos")).alias("f")
    )
    return first.select(
        "event_id",
        F.col("f.start_ts").alias("start_ts"),
        F.col("f.end_ts").alias("end_ts"),
        F.col("f.cause").alias("cause"),
        F.col("f.severity").alias("severity"),
        F.col("f.title").alias("title"),
        F.col("f.message").alias("message"),
        F.to_date(F.col("f.fetched_at")).alias("ingestion_date"),
        F.hour(F.col("f.fetched_at")).alias("ingestion_hour"),
        key_bucket("event_id").alias("key_bucket"),
    )


def disruption_first_sightings_stream(docs: DataFrame, table: str, checkpoint: str, staging: str, available_now: bool = True):
    """Insert each disruption the first time it is seen; later edits never overwrite it."""
    writer = (
        first_sighting_updates(docs)
        .writeStream.outputMode("update")
        .foreachBatch(KeyedUpsert(table, ["event_id"], ["key_bucket"], staging))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 hour")
    return writer.start()


def read_first_sightings(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*LOADED_COLUMNS)


AQ_STREAM_COLUMNS = ["sensor_id", "timestamp", "value", "unit", "parameter"]


def first_value_updates(responses: DataFrame, sensors: DataFrame) -> DataFrame:
    """Per sensor and hour, the value from the earliest response; ties to the smallest value."""
    rows = flatten_air_quality(responses, sensors)
    first = rows.groupBy("sensor_id", "timestamp").agg(
        F.min_by(F.struct("value", "unit", "parameter"), F.struct("fetched_at", "value")).alias("f")
    )
    return first.select(
        "sensor_id",
        "timestamp",
        F.col("f.value").alias("value"),
        F.col("f.unit").alias("unit"),
        F.col("f.parameter").alias("parameter"),
        F.to_date("timestamp").alias("day"),
    )


def air_quality_first_values_stream(
    responses: DataFrame, sensors: DataFrame, table: str, checkpoint: str, staging: str, available_now: bool = True
):
    """Keep one value per sensor and hour, the first one seen, across restarts."""
    writer = (
        first_value_updates(responses, sensors)
        .writeStream.outputMode("update")
        .foreachBatch(KeyedUpsert(table, ["sensor_id", "timestamp"], ["day"], staging))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 hour")
    return writer.start()


def read_first_values(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*AQ_STREAM_COLUMNS)
