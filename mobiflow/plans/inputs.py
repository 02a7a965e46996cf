"""Shared inputs of the jobs: each builds a lazy DataFrame from a data folder."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.config import FACT_START
from mobiflow.functions.times import ntz
from mobiflow.operators.refreshes import load_runs, loaded_hours, run_spans
from mobiflow.operators.station_history import attach_capacity, build_change_log, station_history
from mobiflow.operators.stations import (
    RAW_STATUS_COLUMNS,
    current_reports,
    fct_hourly_station_status,
    flag_reports,
    hourly_station_status,
)
from mobiflow.session import configure_session, work_dir
from mobiflow.sources.sinks import replace_table
from mobiflow.sources.tables import read_table
from mobiflow.streaming.status import finish_hourly, hourly_partials, merge_partials


def status_reports(spark: SparkSession, root: str) -> DataFrame:
    configure_session(spark)
    return read_table(spark, root, "station_reports", RAW_STATUS_COLUMNS)


def change_log(spark: SparkSession, root: str) -> DataFrame:
    configure_session(spark)
    return build_change_log(read_table(spark, root, "station_info_docs", ["file_path", "system_id", "landed_at", "data", "stations"]))


def history(spark: SparkSession, root: str, log: DataFrame | None = None) -> DataFrame:
    """Station versions with validity periods, built in full, written as a table and read back.

    Joins on the result start from files: the change capture is not repeated,
    and Spark knows the table's size when it chooses how to join.
    """
    versions = station_history(change_log(spark, root) if log is None else log)
    path = work_dir(spark, "station-history")
    replace_table(versions, path)
    return spark.read.schema(versions.schema).parquet(path)


def flagged(spark: SparkSession, root: str, hist: DataFrame | None = None, match: str = "as_of", since: datetime | None = None) -> DataFrame:
    """Current reports with capacity and flags, optionally only from ``since`` on (UTC)."""
    cur = current_reports(status_reports(spark, root))
    if since is not None:
        cur = cur.where(F.col("last_reported") >= ntz(since))
    hist = history(spark, root) if hist is None else hist
    return flag_reports(attach_capacity(cur, hist, match))


def hourly_status(
    spark: SparkSession, root: str, match: str = "as_of", since: datetime | None = None, hist: DataFrame | None = None
) -> DataFrame:
    """The hourly rollup of current reports, optionally only of reports from ``since`` on (UTC)."""
    return hourly_station_status(flagged(spark, root, hist, match, since))


def fact_bound(start_date: date = FACT_START) -> datetime:
    """A UTC bound a day before the fact's local cutoff: no earlier report can reach the fact.

    As a plain column-versus-literal filter it reaches the Parquet scan, which
    skips row groups before any per-row time-zone arithmetic runs. It is
    applied after the latest-load selection, which must see whole partitions.
    """
    return datetime.combine(start_date, time()) - timedelta(days=1)


def station_fact(spark: SparkSession, root: str, match: str = "as_of", hist: DataFrame | None = None) -> DataFrame:
    """Rows of the hourly station fact."""
    return fct_hourly_station_status(hourly_status(spark, root, match, since=fact_bound(), hist=hist))


def station_facts_known_at(spark: SparkSession, root: str, moments: list[datetime]) -> list[DataFrame]:
    """The station fact as it could be built at each of ``moments`` (UTC, ascending), for the hours before it.

    Each is built from what had arrived before its moment. The reports are read once for
    all: their hourly sums are kept apart by the moments that they count for. Station
    lists that arrive later say nothing of the capacity in earlier hours, except for
    stations that no earlier list had; a fact leaves these out.
    """
    reports = status_reports(spark, root)
    spans = run_spans(load_runs(loaded_hours(reports)).checkpoint(), moments).drop("is_current")
    recent = reports.where(F.col("station_id").isNotNull() & (F.col("last_reported") >= ntz(fact_bound())))
    counted = recent.join(F.broadcast(spans), ["ingestion_date", "ingestion_hour", "loaded_at"]).where("first <= last")
    hist = history(spark, root)
    sums = hourly_partials(flag_reports(attach_capacity(counted, hist)), "first", "last").checkpoint()
    listed = hist.groupBy("station_id").agg(F.min("valid_from").alias("listed_at"))

    def known_at(i: int, moment: datetime) -> DataFrame:
        stations = listed.where(F.col("listed_at") < ntz(moment))
        known = sums.where(F.lit(i).between(F.col("first"), F.col("last"))).join(F.broadcast(stations), "station_id", "left_semi")
        return fct_hourly_station_status(finish_hourly(merge_partials(known)))

    return [known_at(i, moment) for i, moment in enumerate(moments)]
