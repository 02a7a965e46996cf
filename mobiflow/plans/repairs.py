"""Repair of stored tables that late data has left behind."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.functions.times import floor_hour, ntz
from mobiflow.operators.refreshes import STATION_HOUR, hours_by_refresh, last_refreshed, stale_station_hours, with_refreshes
from mobiflow.operators.station_history import attach_capacity
from mobiflow.operators.stations import FACT_COLUMNS, current_reports, fct_hourly_station_status, flag_reports, hourly_station_status
from mobiflow.plans import inputs
from mobiflow.session import work_dir
from mobiflow.sources.sinks import replace_owned_partitions, replace_table

DAY = ["hour_date"]
MEASURES = [c for c in FACT_COLUMNS if c.startswith(("avg_", "pct_"))]

# Daily at 13:15 UTC, and a last one that sees every row.
REFRESHES = [datetime(2025, 9, 20, 13, 15) + timedelta(days=n) for n in range(43)] + [datetime(9999, 1, 1)]


def _with_day(fact: DataFrame) -> DataFrame:
    return fact.withColumn("hour_date", F.to_date("last_reported_hourly_utc"))


def repair_station_hours(spark: SparkSession, table: str, fresh: DataFrame, hours: DataFrame) -> DataFrame:
    """Bring ``hours`` of the stored station fact up to date and list what that changed.

    ``fresh`` holds the recomputed rows of these station-hours; one without a row there
    is removed. Only days with a difference are rewritten, and their other rows stay as
    they are.
    """
    staged = work_dir(spark, "recomputed_station_hours")
    replace_table(_with_day(fresh), staged)
    fresh, stored = spark.read.parquet(staged), spark.read.parquet(table)

    def side(rows: DataFrame, suffix: str) -> DataFrame:
        return rows.select(*STATION_HOUR, F.lit(True).alias(f"in_{suffix}"), *[F.col(c).alias(f"{c}_{suffix}") for c in MEASURES])

    def differs(measure: str) -> Column:
        old, new = F.col(f"{measure}_before"), F.col(f"{measure}_after")
        return ~old.eqNullSafe(new) & F.coalesce(F.abs(old - new) > 1e-9, F.lit(True))

    change = F.when(F.col("in_before").isNull(), "added").when(F.col("in_after").isNull(), "removed")
    for measure in MEASURES:
        change = change.when(differs(measure), "changed")
    before = stored.join(hours, STATION_HOUR, "left_semi")
    compared = side(before, "before").join(side(fresh, "after"), STATION_HOUR, "full").withColumn("change", change)
    report = work_dir(spark, "repaired_station_hours")
    shown = [f"{c}_{s}" for c in ("avg_num_bikes_available", "pct_time_empty") for s in ("before", "after")]
    replace_table(compared.where("change is not null").select(*STATION_HOUR, "change", *shown), report)
    changes = spark.read.parquet(report)

    days = _with_day(changes).select(*DAY).distinct()
    kept = stored.join(days, DAY, "left_semi").join(changes, STATION_HOUR, "left_anti")
    merged = work_dir(spark, "repaired_days")
    replace_table(kept.unionByName(fresh.join(changes, STATION_HOUR, "left_semi")), merged)
    replace_owned_partitions(spark, spark.read.parquet(merged), table, DAY, days)
    return changes


def store_refreshed_fact(spark: SparkSession, root: str, refreshes: list[datetime], hist: DataFrame, table: str) -> DataFrame:
    """Store the station fact as ``refreshes`` leave it; returns the station-hours that are out of date."""
    reports = with_refreshes(inputs.status_reports(spark, root), refreshes).where(F.col("last_reported") >= ntz(inputs.fact_bound()))
    hours = hours_by_refresh(flag_reports(attach_capacity(reports, hist))).checkpoint()
    replace_table(_with_day(fct_hourly_station_status(last_refreshed(hours))), table, DAY)
    return stale_station_hours(hours).checkpoint()


def recomputed_hours(spark: SparkSession, root: str, hours: DataFrame, hist: DataFrame) -> DataFrame:
    """Rows of the station fact for ``hours`` only, from the current reports of these hours."""
    reports = current_reports(inputs.status_reports(spark, root)).where(F.col("last_reported") >= ntz(inputs.fact_bound()))
    wanted = reports.withColumn("last_reported_hourly_utc", floor_hour("last_reported")).join(hours, STATION_HOUR, "left_semi")
    return fct_hourly_station_status(hourly_station_status(flag_reports(attach_capacity(wanted.drop("last_reported_hourly_utc"), hist))))


def repair_late_station_hours(spark: SparkSession, root: str, refreshes: list[datetime] = REFRESHES) -> DataFrame:
    """Station-hours that daily refreshes left out of date, repaired in the stored fact, with old and new values."""
    hist = inputs.history(spark, root)
    table = work_dir(spark, "fct_hourly_station_status")
    hours = store_refreshed_fact(spark, root, refreshes, hist, table)
    return repair_station_hours(spark, table, recomputed_hours(spark, root, hours, hist), hours)
