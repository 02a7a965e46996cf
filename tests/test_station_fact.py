"""The hourly station fact against a pandas rebuild, and the flag and capacity edge cases."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from mobiflow.operators.station_history import attach_capacity, capacity_periods
from mobiflow.operators.stations import flag_reports, hourly_station_status, rebalancing_needs

HIST_SCHEMA = "station_id string, valid_from timestamp_ntz, valid_to timestamp_ntz, capacity int"
REPORT_SCHEMA = "station_id string, last_reported timestamp_ntz, num_bikes_available int, num_docks_available int"


def _pandas_fact(reports: pd.DataFrame, dim: pd.DataFrame) -> pd.DataFrame:
    latest = reports.groupby(["ingestion_date", "ingestion_hour"])["loaded_at"].transform("max")
    cur = reports[(reports["loaded_at"] == latest) & reports["station_id"].notna()].copy()
    caps = []
    by_station = {sid: g.sort_values("valid_from") for sid, g in dim.groupby("station_id")}
    for sid, lr in zip(cur["station_id"], cur["last_reported"]):
        g = by_station.get(sid)
        if g is None:
            caps.append(np.nan)
            continue
        before = g[g["valid_from"] <= lr]
        row = before.iloc[-1] if len(before) else g.iloc[0]
        caps.append(row["capacity"])
    cur["cap"] = pd.array(caps, dtype="Float64")
    bikes = cur["num_bikes_available"].astype("Float64")
    docks = cur["num_docks_available"].astype("Float64")
    cur["full"] = (bikes == cur["cap"]).fillna(False).astype(float)
    cur["empty"] = (docks == cur["cap"]).fillna(False).astype(float)
    cur["maint"] = cur["cap"] - bikes - docks
    cur["hour"] = cur["last_reported"].dt.floor("h")
    g = cur.groupby(["station_id", "hour"])
    out = pd.DataFrame(
        {
            "inst": g["is_installed"].any(),
            "rent": g["is_renting"].any(),
            "cap": g["cap"].max(),
            "bikes": g["num_bikes_available"].mean(),
            "docks": g["num_docks_available"].mean(),
            "maint": g["maint"].mean(),
            "full": g["full"].mean(),
            "empty": g["empty"].mean(),
        }
    ).reset_index()
    local = out["hour"].dt.tz_localize("UTC").dt.tz_convert("Europe/Paris").dt.tz_localize(None)
    keep = out["inst"] & out["rent"] & out["cap"].notna() & (local >= pd.Timestamp("2025-09-29"))
    return out[keep.fillna(False).astype(bool)]


def test_flags_against_capacity(spark):
    rows = [("s", datetime(2025, 10, 1, 8), b, d) for b, d in [(20, 0), (0, 20), (18, 0), (15, 8), (None, 3)]]
    reports = spark.createDataFrame(rows, REPORT_SCHEMA)
    hist = spark.createDataFrame([("s", datetime(2025, 9, 1), None, 20)], HIST_SCHEMA)
    got = flag_reports(attach_capacity(reports, hist)).orderBy("num_bikes_available").collect()
    by_bikes = {r["num_bikes_available"]: (r["is_full"], r["is_empty"], r["num_bikes_in_maintenance"]) for r in got}
    assert by_bikes[20] == (True, False, 0)
    assert by_bikes[0] == (False, True, 0)
    assert by_bikes[18] == (False, False, 2)
    assert by_bikes[15] == (False, False, -3)
    assert by_bikes[None] == (False, False, None)


def test_unknown_station_has_no_capacity(spark):
    reports = spark.createDataFrame([("x", datetime(2025, 10, 1, 8), 3, 4)], REPORT_SCHEMA)
    hist = spark.createDataFrame([("s", datetime(2025, 9, 1), None, 20)], HIST_SCHEMA)
    r = flag_reports(attach_capacity(reports, hist)).first()
    assert r["station_capacity"] is None and r["is_full"] is False and r["is_empty"] is False


def test_capacity_as_of_versus_all_versions(spark):
    hist = spark.createDataFrame(
        [("s", datetime(2025, 9, 1), datetime(2025, 10, 1), 20), ("s", datetime(2025, 10, 1), None, 30)], HIST_SCHEMA
    )
    reports = spark.createDataFrame([("s", datetime(2025, 10, 5, 8, 30), 30, 0)], REPORT_SCHEMA).withColumns(
        {"is_installed": F.lit(True), "is_renting": F.lit(True), "is_returning": F.lit(None).cast("boolean")}
    )
    as_of = hourly_station_status(flag_reports(attach_capacity(reports, hist, "as_of"))).first()
    every = hourly_station_status(flag_reports(attach_capacity(reports, hist, "all"))).first()
    assert as_of["pct_time_full"] == 1.0
    assert every["pct_time_full"] == 0.5


def test_reports_before_first_version_use_it(spark):
    hist = spark.createDataFrame([("s", datetime(2025, 9, 1), None, 20)], HIST_SCHEMA)
    reports = spark.createDataFrame([("s", datetime(1970, 1, 1), 1, 2)], REPORT_SCHEMA)
    assert attach_capacity(reports, hist).first()["station_capacity"] == 20


def test_autumn_clock_change_keeps_both_utc_hours(spark):
    hist = spark.createDataFrame([("s", datetime(2025, 9, 1), None, 20)], HIST_SCHEMA)
    reports = spark.createDataFrame(
        [("s", datetime(2025, 10, 26, 0, 30), 5, 5), ("s", datetime(2025, 10, 26, 1, 30), 6, 6)], REPORT_SCHEMA
    ).withColumns({"is_installed": F.lit(True), "is_renting": F.lit(True), "is_returning": F.lit(True)})
    from mobiflow.operators.stations import fct_hourly_station_status

    fact = fct_hourly_station_status(hourly_station_status(flag_reports(attach_capacity(reports, hist)))).collect()
    assert len(fact) == 2
    assert {r["last_reported_hourly_cet"] for r in fact} == {datetime(2025, 10, 26, 2, 0)}


def test_busy_station_spreads_over_tasks_and_meets_few_versions(spark):
    """A thousand versions in two capacities: reports keep one row each, dealt over many join keys."""
    start = datetime(2025, 9, 1)
    times = [start + timedelta(minutes=i) for i in range(1000)]
    versions = [("9", t, n, 20 if i < 500 else 30) for i, (t, n) in enumerate(zip(times, [*times[1:], None]))]
    hist = spark.createDataFrame(versions, HIST_SCHEMA)
    assert capacity_periods(hist).count() == 2
    reports = spark.createDataFrame(
        [("9", start + timedelta(hours=h)) for h in range(-48, 24 * 40)], "station_id string, last_reported timestamp_ntz"
    )
    got = attach_capacity(reports, hist).collect()
    assert len(got) == reports.count()
    assert all(r["station_capacity"] == (20 if r["last_reported"] < times[500] else 30) for r in got)
    every = attach_capacity(reports, hist, "all")
    assert every.count() == 2 * reports.count()
    assert {(r["station_capacity"], r["version_count"]) for r in every.collect()} == {(20, 500), (30, 500)}


def test_capacities_are_broadcast_however_many_stations(spark):
    hist = spark.createDataFrame([("1", datetime(2025, 9, 1), None, 20)], HIST_SCHEMA)
    reports = spark.createDataFrame([("1", datetime(2025, 9, 2))], "station_id string, last_reported timestamp_ntz")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plans = [attach_capacity(reports, hist, match)._jdf.queryExecution().executedPlan().toString() for match in ("as_of", "all")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert all("BroadcastHashJoin" in plan and "SortMergeJoin" not in plan for plan in plans)


def test_rebalancing_needs(spark):
    fact = spark.createDataFrame(
        [("1", 8, 1.0, 18.0), ("1", 8, 2.0, None), ("1", 9, None, 4.0), ("2", 8, 0.0, 0.0), ("3", 8, 0.0, 0.0)],
        "station_id string, last_reported_hour_cet int, avg_num_bikes_available double, avg_num_docks_available double",
    )
    stations = spark.createDataFrame(
        [("1", True, False, 20), ("1", False, False, 90), ("2", True, True, None), ("3", True, False, None)],
        "station_id string, is_current boolean, is_deleted boolean, capacity int",
    )
    got = rebalancing_needs(fact, stations).orderBy("hour_cet").collect()
    assert [tuple(r) for r in got] == [("1", 8, 20, 2, 1.5, 18.0, 2.5, 0.0), ("1", 9, 20, 1, None, 4.0, None, 0.0)]
