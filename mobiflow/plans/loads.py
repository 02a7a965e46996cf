"""Loaders that write raw tables the way the hourly, daily and quarterly loads do.

Each loader takes the rows a job computed and applies the table's load rule:
insert-only by key, idempotent append of versions, upsert by key, or
replacement of the partitions a run owns. Loaders also store the table's
checkpoint in a small state table. Running a loader twice over the same input
leaves the table unchanged.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.config import DATA_NOW, HOLIDAY_MIN_YEAR, LOOKBACK
from mobiflow.operators.incremental import CHECKPOINT_SCHEMA, advance_checkpoint, rows_in_lookback
from mobiflow.sources.sinks import append_table, path_exists, read_parquet_or_empty, replace_owned_partitions, replace_table, upsert_by_key
from mobiflow.sources.landed import land_holidays_by_year, read_holiday_years


def insert_new_keys(spark: SparkSession, rows: DataFrame, table: str, keys: list[str], staging: str) -> None:
    """Insert-only load: append rows whose key is not stored yet.

    The new rows are staged before the append, so the anti-join never reads
    the folder being written.
    """
    if path_exists(spark, table):
        rows = rows.join(spark.read.parquet(table).select(*keys), keys, "left_anti")
    replace_table(rows, staging)
    append_table(spark.read.parquet(staging), table)


def append_versions(spark: SparkSession, rows: DataFrame, table: str, keys: list[str], staging: str) -> None:
    """Append rows whose version key is new; the same versions loaded again add nothing."""
    insert_new_keys(spark, rows, table, keys, staging)


def with_run_hour(responses: DataFrame) -> DataFrame:
    """Responses with the UTC date and hour of their fetch, under which a run lands its rows."""
    return responses.withColumns({"run_date": F.to_date("fetched_at"), "run_hour": F.hour("fetched_at")})


def land_run_hours(rows: DataFrame, table: str, responses: DataFrame) -> None:
    """Replace the partition of each run hour that ``responses`` covers, also where no rows are left; other hours stay."""
    replace_owned_partitions(rows.sparkSession, rows, table, ["run_date", "run_hour"], with_run_hour(responses))


def load_status(
    spark: SparkSession, rows: DataFrame, arrivals: DataFrame, rejected: DataFrame, table: str, rejected_path: str, state: str
) -> None:
    """Replace each arrival-hour partition in ``arrivals``, list the messages that were skipped, store the checkpoint.

    The status checkpoint is the newest report time, not capped at now.
    """
    replace_owned_partitions(spark, rows, table, ["ingestion_date", "ingestion_hour"], arrivals)
    append_table(rejected, rejected_path)
    if path_exists(spark, table):
        advance_checkpoint(spark, state, "raw_station_status", spark.read.parquet(table), "last_reported", now=None)


def upsert_measurements(
    spark: SparkSession, rows: DataFrame, table: str, state: str, staging: str, now: datetime = DATA_NOW, lookback: timedelta = LOOKBACK
) -> None:
    """Upsert air-quality rows by sensor and time, then store the checkpoint capped at now.

    Rows from ``lookback`` before the stored checkpoint on are taken again, as
    some sensors report late; a first load takes all.
    """
    known = read_parquet_or_empty(spark, state, CHECKPOINT_SCHEMA).where(F.col("table_name") == "raw_air_quality").first()
    rows = rows_in_lookback(rows, "timestamp", known["last_loaded_at"] if known else None, lookback=lookback)
    rows = rows.withColumn("day", F.to_date("timestamp"))
    upsert_by_key(spark, rows, table, ["sensor_id", "timestamp"], ["day"], staging)
    advance_checkpoint(spark, state, "raw_air_quality", rows, "timestamp", now=now)


def load_holiday_years(spark: SparkSession, yearly_maps: DataFrame, years_path: str, min_year: int = HOLIDAY_MIN_YEAR) -> DataFrame:
    """Store one map per year (replacing those years) and return all stored yearly maps."""
    land_holiday_years = yearly_maps.select("year", "holidays")
    land_holidays_by_year(land_holiday_years, years_path, min_year)
    return read_holiday_years(spark, years_path)


def read_back(spark: SparkSession, table: str, rows: DataFrame, columns: list[str]) -> DataFrame:
    """The stored table in ``columns`` order, or no rows when nothing was ever written."""
    if path_exists(spark, table):
        stored = spark.read.parquet(table)
        return stored.select(*[F.col(c).cast(rows.schema[c].dataType) for c in columns])
    return rows.select(*columns).limit(0)
