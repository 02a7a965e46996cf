"""What was known before an hour, and forecasts for stations with and without history."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from mobiflow.functions.times import ntz
from mobiflow.operators.known_reports import newest_known_report
from mobiflow.operators.models import forecast_bikes
from mobiflow.plans import forecasts, inputs

REPORTS = (
    "station_id string, last_reported timestamp_ntz, loaded_at timestamp_ntz, num_bikes_available int, "
    "num_docks_available int, is_installed boolean, is_renting boolean"
)
HISTORY = (
    "station_id string, last_reported_hourly_utc timestamp_ntz, last_reported_hourly_cet timestamp_ntz, "
    "last_reported_date_cet date, last_reported_hour_cet int, avg_num_bikes_available double, pct_time_empty double"
)
WEATHER = "time timestamp_ntz, temperature_2m double, precipitation double, windspeed_10m double"


def test_only_reports_loaded_before_the_hour_are_known(spark):
    def at(hour, minute=0):
        return datetime(2025, 10, 1, hour, minute)

    reports = [
        ("a", at(8, 10), at(8, 20), 5, 1, True, True),
        ("a", at(8, 40), at(10, 0), 9, 1, True, True),  # loaded as the hour begins: too late for it
        ("a", at(8, 5), at(9, 30), 7, 1, True, True),  # loaded later, but older
        ("a", at(8, 10), at(8, 20), 6, 1, True, True),  # tie: more bikes
        ("a", datetime(1970, 1, 1), at(8, 50), 1, 1, True, True),
        ("b", at(12, 30), at(8, 0), None, 1, True, True),  # a clock that runs ahead
    ]
    hours = spark.createDataFrame(
        [("a", at(8)), ("a", at(9)), ("a", at(10)), ("a", at(11)), ("b", at(9)), ("c", at(9))],
        "station_id string, last_reported_hourly_utc timestamp_ntz",
    )
    got = newest_known_report(hours, spark.createDataFrame(reports, REPORTS)).collect()
    assert {(r[0], r[1].hour): (r[2], r[3]) for r in got} == {
        ("a", 8): (None, None),
        ("a", 9): (6, 50),
        ("a", 10): (6, 110),
        ("a", 11): (9, 140),
        ("b", 9): (None, -210),
        ("c", 9): (None, None),
    }


def _history(spark, rows):
    def row(station, utc, bikes):
        local = utc + timedelta(hours=2)
        return station, utc, local, local.date(), local.hour, bikes, 0.0

    return spark.createDataFrame([row(*r) for r in rows], HISTORY)


def test_every_target_gets_a_forecast(spark):
    start = datetime(2025, 10, 6)
    rows = [
        (station, start + timedelta(hours=h), level + h % 24 / 4)
        for station, level in (("low", 2.0), ("high", 20.0))
        for h in range(96)
    ]
    hour = start + timedelta(days=4, hours=5)
    targets = spark.createDataFrame([(s, hour) for s in ("low", "high", "new")], "station_id string, hour_utc timestamp_ntz")
    weather = spark.createDataFrame([], WEATHER)
    got = {r.station_id: r.forecast_bikes for r in forecast_bikes(_history(spark, rows), weather, targets).collect()}
    assert got["low"] == pytest.approx(3.25, abs=0.1)
    assert got["high"] == pytest.approx(21.25, abs=0.1)
    assert got["new"] == pytest.approx(12.25, abs=0.1)
    without = forecast_bikes(_history(spark, []), weather, targets).collect()
    assert [r.forecast_bikes for r in without] == [0.0, 0.0, 0.0]


def test_repeated_local_hour_is_scored_twice(spark):
    rows = [("a", datetime(2025, 10, 19, 0), datetime(2025, 10, 19, 2), datetime(2025, 10, 19).date(), 2, 4.0, 0.0)] + [
        ("a", datetime(2025, 10, 26, h), datetime(2025, 10, 26, 2), datetime(2025, 10, 26).date(), 2, bikes, 0.0)
        for h, bikes in ((0, 6.0), (1, 7.0), (5, None))
    ]
    got = forecasts.hours_with_week_before(spark.createDataFrame(rows, HISTORY)).collect()
    assert sorted((r.hour_utc.hour, r.actual, r.naive) for r in got) == [(0, 6.0, 4.0), (1, 7.0, 4.0)]


def test_facts_known_at_moments_equal_builds_from_what_had_arrived(spark, data_dir, tmp_path):
    """Also just before the October list lands, when its new stations have no capacity yet."""
    root, moments = f"{data_dir}/sf0.01", [datetime(2025, 10, 1), datetime(2025, 10, 26, 22)]
    columns = ["station_id", "last_reported_hourly_utc", "avg_num_bikes_available", "pct_time_empty"]
    for moment, fact in zip(moments, inputs.station_facts_known_at(spark, root, moments)):
        arrived = str(tmp_path / f"{moment:%d}")
        for name, time in (("station_reports", "loaded_at"), ("station_info_docs", "landed_at")):
            table = spark.read.parquet(f"{root}/{name}.parquet")
            table.where(F.col(time) < ntz(moment)).write.parquet(f"{arrived}/{name}.parquet")
        hours = F.col("last_reported_hourly_utc") < ntz(moment)
        expected = inputs.station_fact(spark, arrived).where(hours).select(*columns)
        got = fact.where(hours).select(*columns)
        assert {tuple(r) for r in got.collect()} == {tuple(r) for r in expected.collect()} != set()
        assert not [f for f in got.inputFiles() if "station_reports" in f]


def test_backtest_beats_repeating_the_week_before(spark, data_dir):
    days = forecasts.LAST_WEEK[:2]
    rows = forecasts.backtest_bikes_forecast(spark, f"{data_dir}/sf0.01", days).collect()
    assert sorted(r.date_cet for r in rows) == days
    assert all(r.station_hours > 0 and r.model_mae < r.naive_mae for r in rows)
