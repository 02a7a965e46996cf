"""Streaming sources: the status topic, or folders of landed Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MESSAGE_COLUMNS = ["kafka_partition", "kafka_offset", "kafka_timestamp", "value"]


def kafka_messages(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Messages of a Kafka topic from the earliest offset, in the landed-message shape.

    Needs the Kafka connector on the classpath. The broker timestamp becomes
    UTC wall clock without zone.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    tz = spark.conf.get("spark.sql.session.timeZone")
    return reader.load().select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.convert_timezone(F.lit(tz), F.lit("UTC"), F.col("timestamp").cast("timestamp_ntz")).alias("kafka_timestamp"),
        F.col("value").cast("string").alias("value"),
    )


def parquet_files(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream over the Parquet files of ``folder``, optionally only those matching ``file_glob``."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def table_stream(spark: SparkSession, root: str, name: str, columns: list[str] | None = None, **options) -> DataFrame:
    """Stream one table of a data folder (``{root}/{name}.parquet``, a file or a folder)."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    if jpath.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(jpath).isDirectory():
        stream = parquet_files(spark, path, schema, **options)
    else:
        stream = parquet_files(spark, root, schema, file_glob=f"{name}.parquet", **options)
    return stream.select(*columns) if columns else stream
