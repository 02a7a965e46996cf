"""Builds of single tables into a store: each table is replaced or upserted, checked, logged and read back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.config import DATA_NOW
from mobiflow.operators import quality as Q
from mobiflow.operators.station_history import CHANGE_LOG_COLUMNS, dim_station
from mobiflow.operators.stations import FACT_COLUMNS, FLAGGED_COLUMNS
from mobiflow.operators.weather import FACT_COLUMNS as WEATHER_COLUMNS
from mobiflow.plans import calendar, disruptions, inputs
from mobiflow.plans.marts import (
    FEEDS,
    MartStore,
    refresh_change_log,
    refresh_flagged_reports,
    refresh_station_fact,
    refresh_weather_fact,
)
from mobiflow.session import configure_session, work_dir
from mobiflow.sources.tables import read_table


def _store(spark: SparkSession) -> MartStore:
    configure_session(spark)
    return MartStore(spark, work_dir(spark, "store"))


def _feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name, FEEDS[name][1])


def _checked(store: MartStore, name: str) -> DataFrame:
    """A stored table, after its assertions ran and their results were logged."""
    rows = store.read(name)
    store.log_checks(name, rows, uuid.uuid4().hex, DATA_NOW)
    return rows


def load_station_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The station change log after appending the versions of every monthly snapshot."""
    return refresh_change_log(_store(spark), _feed(spark, root, "station_info_docs")).select(*CHANGE_LOG_COLUMNS)


def build_dim_station(spark: SparkSession, root: str) -> DataFrame:
    """Station dimension with validity periods, current and deleted flags, replaced in full."""
    store = _store(spark)
    store.replace("dim_station", dim_station(inputs.history(spark, root)))
    return _checked(store, "dim_station")


def build_dim_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Calendar dimension from 2024-01-01 to the end of the third year after now, replaced in full."""
    store = _store(spark)
    store.replace("dim_calendar", calendar.build_dim_calendar(spark, root))
    return _checked(store, "dim_calendar")


def build_fct_daily_transport_disruption(spark: SparkSession, root: str) -> DataFrame:
    """Per local day, distinct disruptions by status, duration, cause and severity, replaced in full."""
    store = _store(spark)
    store.replace("fct_daily_transport_disruption", disruptions.build_fct_daily_transport_disruption(spark, root))
    return _checked(store, "fct_daily_transport_disruption")


def build_fct_hourly_weather(spark: SparkSession, root: str) -> DataFrame:
    """Weather fact: measures, condition, bands and anomaly label of every hour after the newest stored one."""
    store = _store(spark)
    refresh_weather_fact(store, _feed(spark, root, "weather_responses"))
    return _checked(store, "fct_hourly_weather").select(*WEATHER_COLUMNS)


def build_fct_hourly_station_status(spark: SparkSession, root: str) -> DataFrame:
    """The main fact: per station and UTC hour, availability means and full and empty shares.

    Upserted by station and hour; a stored fact is recomputed from two hours before its newest hour.
    """
    store = _store(spark)
    refresh_station_fact(store, inputs.status_reports(spark, root), inputs.history(spark, root))
    _checked(store, "hourly_station_status")
    return _checked(store, "fct_hourly_station_status").select(*FACT_COLUMNS)


def flag_station_reports(spark: SparkSession, root: str) -> DataFrame:
    """Each current report with capacity at report time, full and empty flags and bikes in maintenance."""
    store = _store(spark)
    refresh_flagged_reports(store, inputs.status_reports(spark, root), inputs.history(spark, root))
    return _checked(store, "flagged_station_reports").select(*FLAGGED_COLUMNS)


def _logged(store: MartStore, table: str, check: Q.Check, failing: DataFrame) -> DataFrame:
    """Failing rows of one check, computed once, after its result was logged."""
    failing = store.staged(failing)
    store.log_results(Q.check_result(table, check, failing.count(), store.spark), uuid.uuid4().hex, DATA_NOW)
    return failing


def check_station_one_current(spark: SparkSession, root: str) -> DataFrame:
    """Stations with more than one current version; none when the dimension is right."""
    failing = Q.check_one_current(dim_station(inputs.history(spark, root)), "station_id")
    return _logged(_store(spark), "dim_station", Q.one_current("station_id"), failing)


def check_fct_unique_local_hour(spark: SparkSession, root: str) -> DataFrame:
    """Station and local-hour pairs that occur more than once in the station fact; they only warn."""
    keys = ["station_id", "last_reported_hourly_cet"]
    failing = Q.check_unique_combination(inputs.station_fact(spark, root), keys)
    check = Q.unique_combination(keys, "warn")
    return _logged(_store(spark), "fct_hourly_station_status", check, failing).select(*keys, F.col("occurrences").alias("rows"))
