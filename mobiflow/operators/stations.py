"""Station status: current rows, flags, the hourly rollup and the hourly fact."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobiflow.config import FACT_START, LOCAL_TZ
from mobiflow.functions.times import floor_hour, local_to_utc, ntz, to_local
from mobiflow.operators.station_history import attach_capacity

EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"

RAW_STATUS_COLUMNS = [
    "station_id",
    "num_bikes_available",
    "num_docks_available",
    "is_installed",
    "is_renting",
    "last_reported",
    "timestamp_cet_cest",
    "ingestion_date",
    "ingestion_hour",
    "file_path",
    "loaded_at",
    "is_returning",
]


def latest_load_rows(reports: DataFrame) -> DataFrame:
    """Rows of each ingestion partition's latest load run.

    An hour loaded twice keeps only the later run. The latest load times are
    broadcast, so the reports are not shuffled: there is one row per arrival
    hour, under 9,000 a year however many stations report.
    """
    latest = reports.groupBy("ingestion_date", "ingestion_hour").agg(F.max("loaded_at").alias("loaded_at"))
    return reports.join(F.broadcast(latest), ["ingestion_date", "ingestion_hour", "loaded_at"], "left_semi")


def current_reports(reports: DataFrame) -> DataFrame:
    """Rows of the latest load run of each partition that name a station.

    Exact repeats stay: each poll counts.
    """
    return latest_load_rows(reports).where(F.col("station_id").isNotNull())


def without_epoch(reports: DataFrame) -> DataFrame:
    """Drop reports whose time was missing at the source (1970-01-01 00:00)."""
    return reports.where(F.col("last_reported") != F.expr(EPOCH))


def flag_reports(with_capacity: DataFrame) -> DataFrame:
    """Full, empty and bikes in maintenance against ``station_capacity``.

    Full means bikes equal capacity and empty means docks equal capacity; both
    are false when either side is NULL. Maintenance may be negative.
    """
    cap = F.col("station_capacity")
    return with_capacity.withColumns(
        {
            "is_full": F.coalesce(F.col("num_bikes_available") == cap, F.lit(False)),
            "is_empty": F.coalesce(F.col("num_docks_available") == cap, F.lit(False)),
            "num_bikes_in_maintenance": (cap - F.col("num_bikes_available") - F.col("num_docks_available")).cast("int"),
        }
    )


FLAGGED_COLUMNS = [
    "station_id",
    "last_reported",
    "timestamp_cet_cest",
    "num_bikes_available",
    "num_docks_available",
    "is_installed",
    "is_renting",
    "is_returning",
    "station_capacity",
    "is_full",
    "is_empty",
    "num_bikes_in_maintenance",
    "ingestion_date",
    "ingestion_hour",
    "loaded_at",
]


def flagged_reports(reports: DataFrame, history: DataFrame, match: str = "as_of") -> DataFrame:
    """Current reports with capacity at report time and the three flags."""
    return flag_reports(attach_capacity(current_reports(reports), history, match))


def hourly_aggregates(weight: Column) -> list[Column]:
    """Flags, capacity, weighted means and weighted shares behind the hourly rollup."""

    def mean(column: str) -> Column:
        known = F.sum(F.when(F.col(column).isNotNull(), weight))
        return (F.sum(F.col(column) * weight) / known).alias(f"avg_{column}")

    def share(flag: str) -> Column:
        return F.sum(F.when(F.col(flag), weight).otherwise(0)) / F.sum(weight)

    return [
        F.bool_or("is_installed").alias("is_installed"),
        F.bool_or("is_renting").alias("is_renting"),
        F.bool_or("is_returning").alias("is_returning"),
        F.max("station_capacity").alias("capacity"),
        mean("num_bikes_available"),
        mean("num_docks_available"),
        mean("num_bikes_in_maintenance"),
        share("is_full").alias("pct_time_full"),
        share("is_empty").alias("pct_time_empty"),
        F.sum(weight).alias("report_count"),
    ]


def hourly_station_status(flagged: DataFrame) -> DataFrame:
    """Per station and UTC hour of ``last_reported``: flags, capacity, means, shares.

    Shares are of reports, not of time; repeated polls each count. A row counts
    ``version_count`` times where that column is present. Partial aggregation
    runs before the shuffle, so a station holding a large share of all rows
    does not make one task heavy.
    """
    weight = F.col("version_count") if "version_count" in flagged.columns else F.lit(1).cast("long")
    return flagged.groupBy(
        "station_id", floor_hour("last_reported").alias("last_reported_hourly_utc")
    ).agg(*hourly_aggregates(weight))


FACT_COLUMNS = [
    "station_id",
    "last_reported_hourly_utc",
    "last_reported_hourly_cet",
    "last_reported_date_cet",
    "last_reported_hour_cet",
    "avg_num_bikes_available",
    "avg_num_docks_available",
    "pct_time_full",
    "pct_time_empty",
    "avg_num_bikes_in_maintenance",
]


def with_local_hour(hourly: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    local = to_local("last_reported_hourly_utc", tz)
    return hourly.withColumns(
        {
            "last_reported_hourly_cet": local,
            "last_reported_date_cet": F.to_date(local),
            "last_reported_hour_cet": F.hour(local),
        }
    )


def fct_hourly_station_status(hourly: DataFrame, start_date: date = FACT_START, tz: str = LOCAL_TZ) -> DataFrame:
    """Station-hours that are installed, renting and have a capacity, from the cutoff.

    The fact is keyed on station and UTC hour; at the autumn clock change two
    UTC hours share a local hour. The local cutoff (a midnight) is turned into
    a UTC hour once, so the filter needs no per-row time-zone conversion and
    local columns are computed only for the kept station-hours.
    """
    utc_cutoff = local_to_utc(datetime.combine(start_date, time()), tz)
    kept = hourly.where(
        F.col("is_installed")
        & F.col("is_renting")
        & F.col("capacity").isNotNull()
        & (F.col("last_reported_hourly_utc") >= ntz(utc_cutoff))
    )
    return with_local_hour(kept, tz).select(*FACT_COLUMNS)


def rebalancing_needs(fact: DataFrame, stations: DataFrame, reserve: float = 0.2) -> DataFrame:
    """Expected shortfall of bikes and docks per station and local hour of day.

    The reserve is a share of the station's current capacity, wanted in bikes
    and in docks alike. Deleted stations and those without a capacity are left
    out; hours without a shortfall stay, with 0. A shortfall is null where no
    hour has a mean.
    """
    current = stations.where(F.col("is_current") & ~F.col("is_deleted") & F.col("capacity").isNotNull())
    typical = fact.groupBy("station_id", F.col("last_reported_hour_cet").alias("hour_cet")).agg(
        F.count(F.lit(1)).alias("station_hours"),
        F.avg("avg_num_bikes_available").alias("expected_bikes"),
        F.avg("avg_num_docks_available").alias("expected_docks"),
    )

    def short(expected: str) -> Column:
        missing = F.lit(reserve) * F.col("capacity") - F.col(expected)
        return F.when(missing < 1e-9, 0.0).otherwise(missing)

    return typical.join(current.select("station_id", "capacity"), "station_id").select(
        "station_id",
        "hour_cet",
        "capacity",
        "station_hours",
        "expected_bikes",
        "expected_docks",
        short("expected_bikes").alias("bikes_short"),
        short("expected_docks").alias("docks_short"),
    )
